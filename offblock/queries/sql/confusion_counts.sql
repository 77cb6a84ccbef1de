SELECT model, label, prediction, cell, scored_rows, scored_rows / n AS share
FROM (
    SELECT model, n,
        unnest([1, 1, 0, 0]) AS label,
        unnest([1, 0, 1, 0]) AS prediction,
        unnest(['tp', 'fn', 'fp', 'tn']) AS cell,
        unnest([tp, fn, fp, tn]) AS scored_rows
    FROM $confusion
)
