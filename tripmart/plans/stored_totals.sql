-- Stored summary rows and their trips for 2015-08-01..2015-09-03, duplicates as stored.
SELECT count(*) AS row_count, CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS trip_count
FROM trip_stats WHERE pickup_date BETWEEN DATE '2015-08-01' AND DATE '2015-09-03'
