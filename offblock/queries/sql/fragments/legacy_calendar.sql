-- The relation `schedules` with its calendar features under the legacy conventions.
WITH clocked AS (
    SELECT *,
        CASE WHEN crs_dep_time < 100 THEN crs_dep_time ELSE crs_dep_time // 100 END AS dep_hour,
        crs_dep_time % 100 AS dep_minute,
        CASE WHEN crs_arr_time < 100 THEN crs_arr_time ELSE crs_arr_time // 100 END AS arr_hour,
        crs_arr_time % 100 AS arr_minute,
        [31, 29, 31, 30, 30, 30, 31, 31, 30, 31, 30, 31][flight_month] AS days_in_month,
        (day_of_week IN (1, 7))::INT AS is_weekend
    FROM schedules
)
SELECT * FROM $on_circle
