-- Summary measures of 2015-07-01..2015-09-30 at every level of day, month and zone.
WITH v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_ntaname, passenger_count,
         trip_distance, fare_amount, tip_amount, total_amount,
         (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0 AS minutes
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), m AS (
  SELECT *, CAST(year(pickup_date) * 100 + month(pickup_date) AS INT) AS pickup_month FROM v
  WHERE pickup_date BETWEEN DATE '2015-07-01' AND DATE '2015-09-30'
)
SELECT CASE GROUPING_ID(pickup_month, pickup_date, pickup_ntaname) WHEN 0 THEN 'day and zone' WHEN 1 THEN 'day'
         WHEN 2 THEN 'month and zone' WHEN 3 THEN 'month' WHEN 6 THEN 'zone' ELSE 'period' END AS level,
       pickup_month, pickup_date, pickup_ntaname,
       count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare_amount, avg(tip_amount) AS avg_tip_amount,
       avg(total_amount) AS avg_total_amount, avg(minutes) AS avg_duration_minutes
FROM m
GROUP BY GROUPING SETS ((pickup_month, pickup_date, pickup_ntaname), (pickup_month, pickup_date),
  (pickup_month, pickup_ntaname), (pickup_month), (pickup_ntaname), ())
HAVING count(*) > 0
