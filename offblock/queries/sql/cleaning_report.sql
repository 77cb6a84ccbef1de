WITH judged AS (
    SELECT dep_del30,
        CASE
            WHEN tail_num IS NULL THEN 'no_tail_num'
            WHEN crs_elapsed_time IS NULL THEN 'no_elapsed_time'
            WHEN tail_num = 'Unknow' THEN 'placeholder_tail_num'
            ELSE 'kept'
        END AS outcome,
        6 - list_count([
            taxi_in, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
        ]) AS unfilled
    FROM $flagged_flights
)
SELECT outcome,
    count(dep_del30) AS flights,
    coalesce(sum(dep_del30), 0)::BIGINT AS delayed_flights,
    coalesce(sum(unfilled), 0)::BIGINT AS null_inputs
FROM (SELECT unnest(['no_tail_num', 'no_elapsed_time', 'placeholder_tail_num', 'kept']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
