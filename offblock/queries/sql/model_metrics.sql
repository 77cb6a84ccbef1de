SELECT model, n AS scored_rows, tp, fn, fp, tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy
FROM $confusion
