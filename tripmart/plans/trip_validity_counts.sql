-- Rows and validity-rule breaks per UTC pickup day over all trips; NULL pickups form one NULL day.
WITH f AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
         coalesce(NOT (trip_distance > 0), true) AS bd,
         coalesce(NOT (total_amount > 0), true) AS bt,
         coalesce(NOT (dropoff_datetime > pickup_datetime), true) AS bx
  FROM trips
)
SELECT pickup_date, count(*) AS rows,
       CAST(sum(CAST(bd AS INT)) AS BIGINT) AS bad_distance,
       CAST(sum(CAST(bt AS INT)) AS BIGINT) AS bad_total,
       CAST(sum(CAST(bx AS INT)) AS BIGINT) AS bad_times,
       CAST(sum(CAST(NOT (bd OR bt OR bx) AS INT)) AS BIGINT) AS valid
FROM f GROUP BY pickup_date
