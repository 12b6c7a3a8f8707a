-- Computed against stored control totals for 2015-09-01..2015-09-07.
WITH v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS d, pickup_ntaname
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), g AS (
  SELECT d, pickup_ntaname, count(*) AS n FROM v
  WHERE d BETWEEN DATE '2015-09-01' AND DATE '2015-09-07' GROUP BY d, pickup_ntaname
), e AS (
  SELECT count(*) AS expected_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS expected_trips FROM g
), s AS (
  SELECT count(*) AS stored_rows, CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS stored_trips
  FROM trip_stats WHERE pickup_date BETWEEN DATE '2015-09-01' AND DATE '2015-09-07'
)
SELECT expected_rows, expected_trips, stored_rows, stored_trips,
       expected_rows = stored_rows AND expected_trips = stored_trips AS ok
FROM e, s
