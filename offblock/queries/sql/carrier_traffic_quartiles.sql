SELECT share AS "percent",
    counts[1 + round_even((carriers - 1) * share / 100, 0)::INT] AS flights,
    carriers
FROM (
    SELECT unnest([25, 50, 75]) AS share, list(n ORDER BY n) AS counts, count(*) AS carriers
    FROM (SELECT count(*) AS n FROM $training_flights GROUP BY unique_carrier)
)
