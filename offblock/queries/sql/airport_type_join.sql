SELECT flight_id, origin, dest, o.size AS origin_airport_type, d.size AS dest_airport_type
FROM flights
LEFT JOIN $airport_sizes o ON o.iata_code = origin
LEFT JOIN $airport_sizes d ON d.iata_code = dest
