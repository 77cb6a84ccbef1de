-- The confusion matrix of each model.
SELECT model, count(*) AS n,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn
FROM flight_scores
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model
