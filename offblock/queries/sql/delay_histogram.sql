WITH measured AS (
    UNPIVOT (SELECT dep_delay, arr_delay, COLUMNS('dep_del(15|30)')::DOUBLE FROM $flagged_flights)
    ON COLUMNS(*) INTO NAME measure VALUE v
),
bins AS (
    SELECT measure,
        min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo,
        max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi,
        unnest(range(10)) AS bin
    FROM measured
    GROUP BY measure
)
SELECT measure, bin::INT AS bin,
    lo + bin * (hi - lo) / 10 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (least(floor(10 * (v - lo) / (hi - lo)), 9) = bin) AS flights
FROM bins JOIN measured USING (measure)
GROUP BY measure, bin, lo, hi
