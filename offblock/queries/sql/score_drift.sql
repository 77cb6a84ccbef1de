WITH live AS (
    SELECT model, date_trunc('month', scored_at)::DATE AS month_start, score
    FROM flight_scores
    WHERE score IS NOT NULL AND label IS NULL
),
sides AS (
    SELECT model, month_start, score, true AS is_live FROM live
    UNION ALL
    SELECT model, month_start, score, false
    FROM flight_scores JOIN (SELECT DISTINCT model, month_start FROM live) USING (model)
    WHERE score IS NOT NULL AND label IS NOT NULL
),
shares AS (
    SELECT *,
        count(*) FILTER (is_live) OVER up_to / count(*) FILTER (is_live) OVER whole AS live_share,
        count(*) FILTER (NOT is_live) OVER up_to
            / nullif(count(*) FILTER (NOT is_live) OVER whole, 0) AS baseline_share
    FROM sides
    WINDOW whole AS (PARTITION BY model, month_start),
        up_to AS (PARTITION BY model, month_start ORDER BY score)
)
SELECT model, month_start,
    count(*) FILTER (NOT is_live) AS baseline_rows,
    count(*) FILTER (is_live) AS live_rows,
    avg(score) FILTER (NOT is_live) AS baseline_mean,
    avg(score) FILTER (is_live) AS live_mean,
    max(abs(live_share - baseline_share)) AS drift
FROM shares
GROUP BY model, month_start
