-- Pickup day and minutes (endpoints cut to whole epoch seconds) of valid trips, 2015-09-01..2015-09-07.
SELECT trip_id,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0 AS duration_minutes
FROM trips
WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
  AND CAST(timezone('UTC', pickup_datetime) AS DATE) BETWEEN DATE '2015-09-01' AND DATE '2015-09-07'
