-- The 36 features of every model flight.
WITH schedules AS $model_flights
SELECT flight_id, split, label,
    flight_num::DOUBLE AS flight_num,
    crs_elapsed_time,
    coalesce(taxi_in, 0) AS taxi_in,
    coalesce(carrier_delay, 0) AS carrier_delay,
    coalesce(weather_delay, 0) AS weather_delay,
    coalesce(nas_delay, 0) AS nas_delay,
    coalesce(security_delay, 0) AS security_delay,
    coalesce(late_aircraft_delay, 0) AS late_aircraft_delay,
    COLUMNS('_sin|_cos'),
    is_weekend::DOUBLE AS is_weekend,
    log_distance,
    COLUMNS('carrier_(average|popular|unpopular)|_airport')::DOUBLE,
    COLUMNS('_mean_')
FROM $schedule_features
