SELECT model,
    CASE WHEN score = 1 THEN 9 ELSE greatest(-1, least(10, floor(score * 10))) END::INT AS bin,
    count(*) AS scored_rows,
    avg(score) AS mean_score,
    avg(label) AS observed_rate
FROM flight_scores
WHERE label IS NOT NULL AND score IS NOT NULL
GROUP BY model, bin
