-- Stored keys of 2015-07-01..2015-09-03 classified against a recomputation from trips.
WITH v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_ntaname, passenger_count,
         trip_distance, fare_amount, tip_amount, total_amount,
         (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0 AS minutes
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), c AS (
  SELECT pickup_date, pickup_ntaname, count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
         avg(trip_distance) AS d, avg(fare_amount) AS f, avg(tip_amount) AS t, avg(total_amount) AS a, avg(minutes) AS m
  FROM v WHERE pickup_date BETWEEN DATE '2015-07-01' AND DATE '2015-09-03'
  GROUP BY pickup_date, pickup_ntaname
), s AS (
  SELECT pickup_date, pickup_ntaname, count(*) AS stored_rows, any_value(trip_count) AS trip_count,
         any_value(passenger_count) AS passenger_count, any_value(avg_distance) AS d, any_value(avg_fare_amount) AS f,
         any_value(avg_tip_amount) AS t, any_value(avg_total_amount) AS a, any_value(avg_duration_minutes) AS m
  FROM trip_stats WHERE pickup_date BETWEEN DATE '2015-07-01' AND DATE '2015-09-03'
  GROUP BY pickup_date, pickup_ntaname
), j AS (
  SELECT c.pickup_date AS c_date, c.pickup_ntaname AS c_zone, s.pickup_date AS s_date, s.pickup_ntaname AS s_zone,
         s.stored_rows,
         c.trip_count = s.trip_count AND c.passenger_count IS NOT DISTINCT FROM s.passenger_count
         AND ((c.d IS NULL AND s.d IS NULL) OR coalesce(abs(c.d - s.d) <= 1e-9 * greatest(abs(c.d), abs(s.d)), false))
         AND ((c.f IS NULL AND s.f IS NULL) OR coalesce(abs(c.f - s.f) <= 1e-9 * greatest(abs(c.f), abs(s.f)), false))
         AND ((c.t IS NULL AND s.t IS NULL) OR coalesce(abs(c.t - s.t) <= 1e-9 * greatest(abs(c.t), abs(s.t)), false))
         AND ((c.a IS NULL AND s.a IS NULL) OR coalesce(abs(c.a - s.a) <= 1e-9 * greatest(abs(c.a), abs(s.a)), false))
         AND ((c.m IS NULL AND s.m IS NULL) OR coalesce(abs(c.m - s.m) <= 1e-9 * greatest(abs(c.m), abs(s.m)), false))
         AS same
  FROM c FULL OUTER JOIN s ON c.pickup_date = s.pickup_date AND c.pickup_ntaname IS NOT DISTINCT FROM s.pickup_ntaname
)
SELECT CASE WHEN c_date IS NOT NULL THEN c_date ELSE s_date END AS pickup_date,
       CASE WHEN c_date IS NOT NULL THEN c_zone ELSE s_zone END AS pickup_ntaname,
       CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(CASE WHEN c_date IS NULL THEN 0 ELSE 1 END AS BIGINT) AS computed_rows,
       CASE WHEN s_date IS NULL THEN 'missing' WHEN c_date IS NULL THEN 'extra' WHEN stored_rows > 1 THEN 'duplicated'
            WHEN coalesce(same, false) THEN 'match' ELSE 'differs' END AS status
FROM j
