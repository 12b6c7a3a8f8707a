-- Valid trips and mean charge per pickup zone, 2015-09-01..2015-09-07 against the seven days before.
WITH v AS (
  SELECT pickup_ntaname, total_amount,
         CAST(timezone('UTC', pickup_datetime) AS DATE) >= DATE '2015-09-01' AS is_current
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
    AND CAST(timezone('UTC', pickup_datetime) AS DATE) BETWEEN DATE '2015-08-25' AND DATE '2015-09-07'
), z AS (
  SELECT pickup_ntaname, count(*) FILTER (is_current) AS trip_count,
         count(*) FILTER (NOT is_current) AS previous_trip_count,
         avg(total_amount) FILTER (is_current) AS avg_total_amount,
         avg(total_amount) FILTER (NOT is_current) AS previous_avg_total_amount
  FROM v GROUP BY pickup_ntaname
)
SELECT pickup_ntaname, trip_count, previous_trip_count,
       (trip_count - previous_trip_count) / CAST(nullif(previous_trip_count, 0) AS DOUBLE) AS trip_change,
       avg_total_amount, previous_avg_total_amount
FROM z
