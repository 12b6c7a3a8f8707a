-- Outcome of applying each refresh request in request order: rejected, failed_empty or refreshed.
WITH b AS (
  SELECT request_id, run_date - INTERVAL 1 DAY AS dflt,
         first_date IS NOT NULL AND first_date <> '' AS fg,
         last_date IS NOT NULL AND last_date <> '' AS lg,
         CASE WHEN regexp_full_match(first_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND first_date NOT LIKE '0000-%'
              THEN try_strptime(first_date, '%Y-%m-%d') END AS fd,
         CASE WHEN regexp_full_match(last_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND last_date NOT LIKE '0000-%'
              THEN try_strptime(last_date, '%Y-%m-%d') END AS ld
  FROM refresh_requests
), r AS (
  SELECT request_id,
         CAST(CASE WHEN fg THEN fd ELSE dflt END AS DATE) AS f,
         CAST(CASE WHEN lg THEN ld WHEN fg THEN fd ELSE dflt END AS DATE) AS l,
         NOT (fg AND fd IS NULL) AND NOT (lg AND ld IS NULL) AS wf
  FROM b
), a AS (
  SELECT request_id, f, l, coalesce(wf AND f <= l, false) AS accepted FROM r
), v AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS d FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND dropoff_datetime > pickup_datetime
), h AS (
  SELECT a.request_id, CAST(count(v.d) AS BIGINT) AS valid_trips
  FROM a LEFT JOIN v ON v.d BETWEEN a.f AND a.l WHERE a.accepted GROUP BY a.request_id
)
SELECT a.request_id, CASE WHEN a.accepted THEN a.f END AS first_day, CASE WHEN a.accepted THEN a.l END AS last_day,
       h.valid_trips,
       CASE WHEN NOT a.accepted THEN 'rejected' WHEN h.valid_trips = 0 THEN 'failed_empty' ELSE 'refreshed' END AS outcome
FROM a LEFT JOIN h ON a.request_id = h.request_id
