WITH features AS $features
SELECT flight_id, split, label,
    (COLUMNS(* EXCLUDE (flight_id, split, label))
        - min(COLUMNS(* EXCLUDE (flight_id, split, label))) FILTER (split = 'train') OVER ())
    / coalesce(nullif(
        max(COLUMNS(* EXCLUDE (flight_id, split, label))) FILTER (split = 'train') OVER ()
        - min(COLUMNS(* EXCLUDE (flight_id, split, label))) FILTER (split = 'train') OVER (),
    0), 1)
FROM features
