-- Per model and distinct score: its rows of each label, those at or above it, and all.
SELECT *,
    (sum(ones) OVER downwards)::BIGINT AS tp,
    (sum(zeros) OVER downwards)::BIGINT AS fp,
    (sum(ones) OVER (PARTITION BY model))::BIGINT AS all_ones,
    (sum(zeros) OVER (PARTITION BY model))::BIGINT AS all_zeros
FROM (
    SELECT model, score, count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros
    FROM flight_scores
    WHERE label IS NOT NULL AND score IS NOT NULL
    GROUP BY model, score
)
WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
