SELECT flight_id, split, saved_label, coalesce(dep_delay > 30, false)::INT AS label,
    present.* EXCLUDE (flight_id, report_id)
FROM (SELECT flight_id, split, label AS saved_label FROM $model_flights) saved
JOIN $current_flights present USING (flight_id)
