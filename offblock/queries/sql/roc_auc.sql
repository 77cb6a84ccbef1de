SELECT model, all_ones AS delayed_rows, all_zeros AS punctual_rows,
    sum(zeros * (tp - ones / 2)) / nullif(all_ones::DOUBLE * all_zeros, 0) AS roc_auc
FROM $score_steps
GROUP BY model, all_ones, all_zeros
