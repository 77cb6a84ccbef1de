WITH traffic AS (
    SELECT airport,
        coalesce(sum(flights) FILTER (role = 'origin'), 0)::BIGINT AS departures,
        coalesce(sum(flights) FILTER (role = 'dest'), 0)::BIGINT AS arrivals
    FROM $airport_traffic
    GROUP BY airport
)
SELECT airport, departures, arrivals,
    count(iata_code) AS listed_rows,
    count(DISTINCT airport_type) AS listed_types,
    CASE
        WHEN listed_rows = 0 THEN 'missing'
        WHEN count(*) FILTER (
            airport_type IN ('large_airport', 'medium_airport', 'small_airport')
        ) = 0 THEN 'unusable'
        WHEN listed_types > 1 THEN 'conflict'
        WHEN listed_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM traffic LEFT JOIN airport_types ON iata_code = airport
GROUP BY airport, departures, arrivals
