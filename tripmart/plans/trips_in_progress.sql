-- Trips under way per hour of 2015-09-01..2015-09-07: peak, its first instant, and mean.
WITH latest AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC NULLS LAST, pickup_datetime DESC NULLS LAST,
    dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
    fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST) = 1
), v AS (
  SELECT epoch_us(pickup_datetime) AS a, epoch_us(dropoff_datetime) AS b FROM latest
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), h AS (
  SELECT epoch_us(TIMESTAMPTZ '2015-09-01 00:00:00+00') + i * 3600000000 AS s FROM range(168) r(i)
), moments AS (
  SELECT s, s AS t FROM h UNION SELECT s, a FROM h JOIN v ON a > s AND a < s + 3600000000
), busy AS (
  SELECT s, t, (SELECT count(*) FROM v WHERE a <= t AND b > t) AS n FROM moments
), peaks AS (
  SELECT s, max(n) AS n, min_by(t, (-n, t)) AS t FROM busy GROUP BY s
)
SELECT make_timestamptz(s) AS hour_start, n AS peak_trips, make_timestamptz(t) AS peak_at,
       (SELECT coalesce(sum(least(b, s + 3600000000) - greatest(a, s)), 0) FROM v WHERE a < s + 3600000000 AND b > s)
         / 3600000000 AS avg_trips
FROM peaks
