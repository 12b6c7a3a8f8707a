-- Valid trips per UTC pickup day and those loaded at or after 03:00 UTC on the next day.
WITH v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, loaded_at
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), d AS (
  SELECT pickup_date,
         epoch_us(loaded_at) - epoch_us(CAST(pickup_date AS TIMESTAMP) + INTERVAL 27 HOUR) AS delay_us
  FROM v
)
SELECT pickup_date, count(*) AS valid_trips,
       CAST(sum(CAST(delay_us >= 0 AS INT)) AS BIGINT) AS late_trips,
       sum(CAST(delay_us >= 0 AS INT)) / count(*) AS late_share,
       max(CASE WHEN delay_us >= 0 THEN delay_us END) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY pickup_date
