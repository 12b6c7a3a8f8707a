-- Days whose trip rows were loaded after the day's latest stored run instant.
WITH s AS (
  SELECT pickup_date, max(processed_at) AS last_processed_at FROM trip_stats GROUP BY pickup_date
), t AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, loaded_at,
         coalesce(trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime, false) AS valid
  FROM trips WHERE pickup_datetime IS NOT NULL
)
SELECT t.pickup_date, max(s.last_processed_at) AS last_processed_at,
       CAST(sum(CASE WHEN s.last_processed_at IS NULL THEN CAST(t.valid AS INT)
                     ELSE CAST(t.loaded_at > s.last_processed_at AS INT) END) AS BIGINT) AS late_rows,
       max(t.loaded_at) AS last_loaded_at
FROM t LEFT JOIN s ON t.pickup_date = s.pickup_date
GROUP BY t.pickup_date
HAVING sum(CASE WHEN s.last_processed_at IS NULL THEN CAST(t.valid AS INT)
                ELSE CAST(t.loaded_at > s.last_processed_at AS INT) END) > 0
