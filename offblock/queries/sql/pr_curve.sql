WITH steps AS $score_steps
SELECT model, score AS threshold, tp, fp,
    tp / (tp + fp) AS "precision", tp / nullif(all_ones, 0) AS recall
FROM steps
UNION ALL
SELECT model, max(score) + 1, 0, 0, 1, 0 FROM steps GROUP BY model
