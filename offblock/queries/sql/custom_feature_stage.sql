SELECT flight_id, tier AS carrier_popularity, ln(distance) AS log_distance,
    coalesce(taxi_in, 0) AS taxi_in,
    coalesce(carrier_delay, 0) AS carrier_delay,
    coalesce(weather_delay, 0) AS weather_delay,
    coalesce(nas_delay, 0) AS nas_delay,
    coalesce(security_delay, 0) AS security_delay,
    coalesce(late_aircraft_delay, 0) AS late_aircraft_delay
FROM flights LEFT JOIN $exploration_tiers USING (unique_carrier)
