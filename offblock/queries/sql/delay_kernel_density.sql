WITH measured AS $delay_values,
grid AS (
    SELECT measure, count(*) AS n,
        stddev_samp(v) * pow(count(*), -0.2::DOUBLE) AS h,
        min(v) - 3 * h AS lo,
        max(v) + 3 * h AS hi,
        unnest(range(200)) AS point
    FROM measured
    GROUP BY measure
    HAVING min(v) < max(v)
),
curves AS (
    SELECT measure, point, minutes, h,
        sum(copies * exp(-0.5 * pow((minutes - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS height
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS minutes FROM grid)
    JOIN (SELECT measure, v, count(*) AS copies FROM measured GROUP BY ALL) USING (measure)
    GROUP BY measure, point, minutes, h, n
)
SELECT measure, point::INT AS point, minutes, h AS bandwidth,
    CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
FROM curves
