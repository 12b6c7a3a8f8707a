-- One row per trip id: the one loaded last; ties go to the greatest row, null lowest.
SELECT * FROM trips
QUALIFY row_number() OVER (
  PARTITION BY trip_id
  ORDER BY loaded_at DESC, pickup_datetime DESC NULLS LAST, dropoff_datetime DESC NULLS LAST,
           passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST,
           tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST, payment_type DESC NULLS LAST,
           pickup_ntaname DESC NULLS LAST, dropoff_ntaname DESC NULLS LAST
) = 1
