-- Trip ids on more than one row: copies, distinct versions ignoring loaded_at, load time range.
WITH c AS (
  SELECT trip_id, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM trips GROUP BY trip_id HAVING count(*) > 1
), v AS (
  SELECT trip_id, count(*) AS versions FROM (
    SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
           tip_amount, total_amount, payment_type, pickup_ntaname, dropoff_ntaname
    FROM trips) GROUP BY trip_id
)
SELECT c.trip_id, c.copies, v.versions, c.first_loaded_at, c.last_loaded_at
FROM c JOIN v ON c.trip_id = v.trip_id
