-- The relation `profiled` as one row per cell, with the column's type and the value as text.
SELECT flight_id, column_name, cell.type, cell.text
FROM (
    UNPIVOT (
        SELECT flight_id, {
            'type': typeof(COLUMNS(* EXCLUDE flight_id)),
            'text': COLUMNS(* EXCLUDE flight_id)::VARCHAR
        }
        FROM profiled
    )
    ON COLUMNS(* EXCLUDE flight_id) INTO NAME column_name VALUE cell
)
