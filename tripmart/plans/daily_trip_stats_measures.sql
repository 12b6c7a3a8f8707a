-- Daily summary of 2015-09-01..2015-09-07 per (day, zone), every column but the run instant.
WITH v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_ntaname, passenger_count,
         trip_distance, fare_amount, tip_amount, total_amount,
         (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0 AS minutes
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
)
SELECT pickup_date, pickup_ntaname, count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare_amount, avg(tip_amount) AS avg_tip_amount,
       avg(total_amount) AS avg_total_amount, avg(minutes) AS avg_duration_minutes
FROM v WHERE pickup_date BETWEEN DATE '2015-09-01' AND DATE '2015-09-07'
GROUP BY pickup_date, pickup_ntaname
