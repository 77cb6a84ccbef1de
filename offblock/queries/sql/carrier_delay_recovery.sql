WITH fitted AS (
    SELECT unique_carrier, count(dep_delay + arr_delay) AS pairs,
        count(DISTINCT dep_delay) FILTER (arr_delay IS NOT NULL) > 1 AS varies,
        CASE WHEN varies THEN regr_slope(arr_delay, dep_delay) END AS slope,
        CASE WHEN varies THEN regr_intercept(arr_delay, dep_delay) END AS intercept
    FROM flights GROUP BY unique_carrier
)
SELECT unique_carrier, pairs AS flights, slope, intercept,
    avg(abs(arr_delay - (intercept + slope * dep_delay))) AS mean_miss
FROM flights JOIN fitted USING (unique_carrier)
GROUP BY unique_carrier, pairs, slope, intercept
