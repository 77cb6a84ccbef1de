WITH counted AS (
    SELECT column_name, category, count(*) AS flights
    FROM (
        UNPIVOT $training_flights
        ON unique_carrier, origin, dest INTO NAME column_name VALUE category
    )
    GROUP BY ALL
),
quartiles AS (
    SELECT column_name,
        counts[1 + round_even((len(counts) - 1) / 4, 0)::INT] AS lower_quartile,
        counts[1 + round_even(3 * (len(counts) - 1) / 4, 0)::INT] AS upper_quartile
    FROM (SELECT column_name, list(flights ORDER BY flights) AS counts FROM counted GROUP BY ALL)
)
SELECT *,
    CASE
        WHEN flights > upper_quartile THEN 'popular'
        WHEN flights <= lower_quartile THEN 'unpopular'
        ELSE 'average'
    END AS tier
FROM counted JOIN quartiles USING (column_name)
