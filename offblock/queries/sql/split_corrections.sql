WITH old_cells AS (
    FROM (SELECT flight_id, COLUMNS(* EXCLUDE (flight_id))::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (flight_id))))
),
new_cells AS (
    FROM (
        SELECT flight_id, COLUMNS(* EXCLUDE (flight_id, report_id))::VARCHAR FROM $current_flights
    )
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (flight_id))))
)
SELECT flight_id, split, column_name,
    CASE
        WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'emptied' ELSE 'altered'
    END AS change,
    old_value, new_value
FROM (SELECT flight_id, split FROM $model_flights) saved
JOIN old_cells USING (flight_id)
JOIN new_cells USING (flight_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
