WITH ranked AS (
    SELECT tail_num, count(dep_delay) AS delay_count, avg(dep_delay) AS delay_mean,
        row_number() OVER (ORDER BY count(dep_delay) DESC, tail_num) AS rank,
        count(*) OVER () AS aircraft
    FROM flights
    WHERE tail_num IS NOT NULL
    GROUP BY tail_num
)
SELECT extreme, (row_number() OVER (PARTITION BY extreme ORDER BY rank))::INT AS place,
    tail_num, delay_count, delay_mean,
    delay_mean / nullif(sum(delay_mean) OVER (PARTITION BY extreme), 0) AS share
FROM (
    SELECT 'most' AS extreme, * FROM ranked WHERE rank <= 10
    UNION ALL
    SELECT 'least', * FROM ranked WHERE rank > aircraft - 9
)
