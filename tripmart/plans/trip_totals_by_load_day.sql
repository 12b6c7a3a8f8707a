-- Additive totals of all valid trips per pickup day, zone and load date.
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_ntaname,
       CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_date, count(*) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS passenger_count, sum(trip_distance) AS distance_sum,
       sum(fare_amount) AS fare_sum, count(fare_amount) AS fare_count, sum(tip_amount) AS tip_sum,
       count(tip_amount) AS tip_count, sum(total_amount) AS total_sum,
       CAST(sum(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) AS BIGINT) AS duration_seconds
FROM trips
WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
GROUP BY ALL
