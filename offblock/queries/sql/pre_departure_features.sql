WITH schedules AS (
    SELECT DISTINCT * FROM flight_requests
    WHERE unique_carrier IS NOT NULL AND flight_num IS NOT NULL AND crs_elapsed_time IS NOT NULL
        AND origin IS NOT NULL AND dest IS NOT NULL
        AND flight_year BETWEEN 1 AND 9999
        AND try(make_date(flight_year, flight_month, day_of_month)) IS NOT NULL
        AND day_of_week BETWEEN 1 AND 7
        AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
        AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
        AND distance > 0
)
SELECT request_id, flight_id,
    flight_num::DOUBLE AS flight_num,
    crs_elapsed_time,
    COLUMNS('_sin|_cos'),
    is_weekend::DOUBLE AS is_weekend,
    log_distance,
    COLUMNS('carrier_(average|popular|unpopular)|_airport')::DOUBLE,
    COLUMNS('_mean_')
FROM $schedule_features
