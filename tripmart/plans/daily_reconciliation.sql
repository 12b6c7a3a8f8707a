-- Computed against stored control totals for every day of 2015-09-01..2015-09-07.
WITH cal AS (
  SELECT CAST(unnest(generate_series(DATE '2015-09-01', DATE '2015-09-07', INTERVAL 1 DAY)) AS DATE) AS pickup_date
), v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_ntaname
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), g AS (
  SELECT pickup_date, pickup_ntaname, count(*) AS n FROM v GROUP BY pickup_date, pickup_ntaname
), e AS (
  SELECT pickup_date, count(*) AS rows, sum(n) AS trips FROM g GROUP BY pickup_date
), s AS (
  SELECT pickup_date, count(*) AS rows, sum(trip_count) AS trips FROM trip_stats GROUP BY pickup_date
)
SELECT cal.pickup_date,
       CAST(coalesce(e.rows, 0) AS BIGINT) AS expected_rows, CAST(coalesce(e.trips, 0) AS BIGINT) AS expected_trips,
       CAST(coalesce(s.rows, 0) AS BIGINT) AS stored_rows, CAST(coalesce(s.trips, 0) AS BIGINT) AS stored_trips,
       coalesce(e.rows, 0) = coalesce(s.rows, 0) AND coalesce(e.trips, 0) = coalesce(s.trips, 0) AS ok
FROM cal LEFT JOIN e ON cal.pickup_date = e.pickup_date LEFT JOIN s ON cal.pickup_date = s.pickup_date
