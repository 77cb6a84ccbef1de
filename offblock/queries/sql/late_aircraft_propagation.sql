SELECT flight_id, tail_num,
    lag(flight_id) OVER legs AS previous_flight_id,
    (flight_date - lag(flight_date) OVER legs)::INT AS days_between,
    lag(arr_delay) OVER legs AS previous_arr_delay,
    dep_delay, late_aircraft_delay
FROM (SELECT *, make_date(flight_year, flight_month, day_of_month) AS flight_date FROM flights)
WHERE tail_num <> 'Unknow'
WINDOW legs AS (PARTITION BY tail_num ORDER BY flight_date, crs_dep_time, flight_id)
QUALIFY lag(dest) OVER legs = origin
