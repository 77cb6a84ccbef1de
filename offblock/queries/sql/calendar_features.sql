WITH schedules AS (SELECT * FROM flights)
SELECT flight_id,
    dep_hour, dep_minute, arr_hour, arr_minute, days_in_month, is_weekend, COLUMNS('_sin|_cos')
FROM $legacy_calendar
