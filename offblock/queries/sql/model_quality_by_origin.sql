-- The area follows from the rank sum of the delayed rows, equal scores sharing their mean rank.
WITH ranked AS (
    SELECT model, origin, label, prediction,
        rank() OVER (PARTITION BY model, origin ORDER BY score)
            + (count(*) OVER (PARTITION BY model, origin, score) - 1) / 2 AS mean_rank
    FROM flight_scores JOIN flights USING (flight_id)
    WHERE label IS NOT NULL AND score IS NOT NULL AND prediction IS NOT NULL
)
SELECT model, origin,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (16.6 * tp + 81.3 * fn + 0.5 * fp)::DOUBLE / count(*) AS expected_cost,
    (sum(mean_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS roc_auc
FROM ranked
GROUP BY model, origin
