SELECT score_id, flight_id, model, score, prediction, report_id,
    CASE WHEN report_id IS NOT NULL THEN coalesce(dep_delay > 30, false)::INT END AS label
FROM flight_scores forecast LEFT JOIN $latest_reports USING (flight_id)
WHERE forecast.label IS NULL
