-- One size per airport. The order of precedence happens to be alphabetical.
SELECT iata_code, min(airport_type) AS size
FROM airport_types
WHERE airport_type IN ('large_airport', 'medium_airport', 'small_airport')
GROUP BY iata_code
