-- Every trip row breaking at least one validity rule, with never-null rule flags.
WITH f AS (
  SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance, total_amount, loaded_at,
         coalesce(NOT (trip_distance > 0), true) AS bad_distance,
         coalesce(NOT (total_amount > 0), true) AS bad_total,
         coalesce(NOT (dropoff_datetime > pickup_datetime), true) AS bad_times
  FROM trips
)
SELECT * FROM f WHERE bad_distance OR bad_total OR bad_times
