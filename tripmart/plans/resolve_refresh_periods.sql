-- Each refresh request resolved by the default-date rules, or rejected.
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
)
SELECT request_id, CASE WHEN accepted THEN f END AS first_day, CASE WHEN accepted THEN l END AS last_day, accepted
FROM a
