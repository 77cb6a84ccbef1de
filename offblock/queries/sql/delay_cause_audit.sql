SELECT unique_carrier,
    count(*) AS flights,
    count(*) FILTER (late) AS late_arrivals,
    count(*) FILTER (late AND given = 0) AS no_causes,
    count(*) FILTER (late AND given BETWEEN 1 AND 4) AS partial_causes,
    count(*) FILTER (late AND given = 5 AND gap <= 0.5) AS sum_matches,
    count(*) FILTER (late AND given = 5 AND gap > 0.5) AS sum_differs,
    count(*) FILTER (NOT late AND given > 0) AS unexpected_causes,
    count(*) FILTER (1 IN (cancelled, diverted) AND given > 0) AS disrupted_with_causes
FROM (
    SELECT *,
        arr_del15 = 1 AS late,
        [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay] AS causes,
        list_count(causes) AS given,
        abs(list_sum(causes) - arr_delay) AS gap
    FROM $flagged_flights
)
GROUP BY unique_carrier
