SELECT pow(2, floor(log2(n + 0.5)))::BIGINT AS min_load,
    count(*) AS destination_days,
    count(DISTINCT dest) AS destinations,
    sum(n)::BIGINT AS flights,
    sum(late)::BIGINT AS late_flights,
    sum(late) / sum(n) AS late_rate
FROM (
    SELECT dest, count(*) AS n, sum(dep_del15) AS late
    FROM $flagged_flights
    GROUP BY dest, flight_year, flight_month, day_of_month
)
GROUP BY min_load
