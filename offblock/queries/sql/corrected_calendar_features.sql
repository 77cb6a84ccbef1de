WITH clocked AS (
    SELECT DISTINCT *,
        make_date(flight_year, flight_month, day_of_month) AS flight_date,
        crs_dep_time // 100 AS dep_hour,
        crs_dep_time % 100 AS dep_minute,
        crs_arr_time // 100 AS arr_hour,
        crs_arr_time % 100 AS arr_minute,
        day(last_day(flight_date))::INT AS days_in_month,
        (day_of_week IN (6, 7))::INT AS is_weekend
    FROM flight_reports
)
SELECT report_id, flight_date,
    dep_hour, dep_minute, arr_hour, arr_minute, days_in_month, is_weekend, COLUMNS('_sin|_cos')
FROM $on_circle
