SELECT (row_number() OVER (ORDER BY flight_id))::INT AS place, *
FROM flights
ORDER BY flight_id
LIMIT 5
