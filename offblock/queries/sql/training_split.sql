SELECT flight_id, split, label,
    flight_month, day_of_month, day_of_week, crs_dep_time, crs_arr_time, unique_carrier,
    flight_num, tail_num, crs_elapsed_time, origin, dest, distance, taxi_in,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
FROM $model_flights
