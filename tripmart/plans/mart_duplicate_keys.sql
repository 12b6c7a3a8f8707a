-- Stored summary keys (NULL zone a key of its own) that occur more than once.
SELECT pickup_date, pickup_ntaname, count(*) AS copies, CAST(sum(trip_count) AS BIGINT) AS trips_stored
FROM trip_stats GROUP BY pickup_date, pickup_ntaname HAVING count(*) > 1
