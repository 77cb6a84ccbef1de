SELECT model, scored_at::DATE AS score_date,
    count(*) AS scored_rows,
    count(*) FILTER (score IS NULL OR prediction IS NULL) AS failed_rows,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    CASE WHEN tp + fn + fp > 0 THEN 2 * tp / (2 * tp + fp + fn) WHEN tn > 0 THEN 0 END AS f1,
    (16.6 * tp + 81.3 * fn + 0.5 * fp)::DOUBLE / nullif(tp + fn + fp + tn, 0) AS expected_cost
FROM flight_scores
GROUP BY model, score_date
