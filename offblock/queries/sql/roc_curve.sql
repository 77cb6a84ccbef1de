WITH steps AS $score_steps,
points AS (
    SELECT model, score AS threshold, tp, fp, all_ones, all_zeros
    FROM steps
    WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
    QUALIFY row_number() OVER downwards = 1
        OR [ones, zeros] IS DISTINCT FROM lead([ones, zeros]) OVER downwards
    UNION ALL
    SELECT model, max(score) + 1, 0, 0, all_ones, all_zeros
    FROM steps
    GROUP BY model, all_ones, all_zeros
)
SELECT model, threshold, tp, fp, tp / nullif(all_ones, 0) AS tpr, fp / nullif(all_zeros, 0) AS fpr
FROM points
