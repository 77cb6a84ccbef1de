-- The flights with their three lateness flags.
SELECT *,
    coalesce(dep_delay > 15, false)::INT AS dep_del15,
    coalesce(arr_delay > 15, false)::INT AS arr_del15,
    coalesce(dep_delay > 30, false)::INT AS dep_del30
FROM flights
