-- The confusion matrix of each model when the scores strictly above a threshold are flagged.
WITH steps AS $score_steps
SELECT model, threshold, tp, all_ones - tp AS fn, fp, all_zeros - fp AS tn
FROM (
    SELECT model, score AS threshold, tp - ones AS tp, fp - zeros AS fp, all_ones, all_zeros
    FROM steps
    UNION ALL
    SELECT model, min(score) - 1, all_ones, all_zeros, all_ones, all_zeros
    FROM steps
    GROUP BY model, all_ones, all_zeros
)
