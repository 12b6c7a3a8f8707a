-- Summary rows and valid trips behind them for 2015-09-01..2015-09-07.
WITH v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS d, pickup_ntaname
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), g AS (
  SELECT d, pickup_ntaname, count(*) AS n FROM v
  WHERE d BETWEEN DATE '2015-09-01' AND DATE '2015-09-07' GROUP BY d, pickup_ntaname
)
SELECT count(*) AS row_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS trip_count FROM g
