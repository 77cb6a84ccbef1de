WITH sizes AS (
    SELECT CASE WHEN k IS NULL THEN 'all' ELSE 'without_' || k END AS fit, label,
        m - coalesce((m + 2 - k) // 3, 0) AS class_rows
    FROM (
        SELECT label, count(*) AS m, unnest([NULL, 0, 1, 2]) AS k
        FROM $training_flights
        GROUP BY label
    )
)
SELECT fit, label, class_rows,
    (sum(class_rows) OVER same_fit)::BIGINT AS fit_rows,
    sum(class_rows) OVER same_fit / (count(*) OVER same_fit * class_rows) AS weight
FROM sizes
WHERE class_rows > 0
WINDOW same_fit AS (PARTITION BY fit)
