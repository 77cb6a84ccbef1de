SELECT origin, count(dep_delay) AS delay_count,
    min(dep_delay) AS delay_min, max(dep_delay) AS delay_max, avg(dep_delay) AS delay_mean,
    stddev_samp(dep_delay) AS delay_std, coalesce(sum(dep_delay), 0) AS delay_sum,
    sum(dep_delay) FILTER (place <= (late_flights + 9) // 10)
        / sum(dep_delay) FILTER (dep_delay > 0) AS worst_tenth_share
FROM (
    SELECT origin, dep_delay,
        row_number() OVER (PARTITION BY origin ORDER BY dep_delay DESC NULLS LAST) AS place,
        count(*) FILTER (dep_delay > 0) OVER (PARTITION BY origin) AS late_flights
    FROM flights
)
GROUP BY origin
