WITH routes AS (SELECT flight_id, unique_carrier, origin, dest FROM flights)
SELECT * EXCLUDE (unique_carrier, origin, dest) FROM $indicators
