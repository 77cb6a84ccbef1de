-- The relation `clocked` with a sine and a cosine for each of its seven cycles.
SELECT *,
    round(sin(2 * pi() * flight_month / 12), 13) + 0 AS month_sin,
    round(cos(2 * pi() * flight_month / 12), 13) + 0 AS month_cos,
    round(sin(2 * pi() * day_of_month / days_in_month), 13) + 0 AS day_of_month_sin,
    round(cos(2 * pi() * day_of_month / days_in_month), 13) + 0 AS day_of_month_cos,
    round(sin(2 * pi() * day_of_week / 7), 13) + 0 AS day_of_week_sin,
    round(cos(2 * pi() * day_of_week / 7), 13) + 0 AS day_of_week_cos,
    round(sin(2 * pi() * dep_hour / 24), 13) + 0 AS dep_hour_sin,
    round(cos(2 * pi() * dep_hour / 24), 13) + 0 AS dep_hour_cos,
    round(sin(2 * pi() * dep_minute / 60), 13) + 0 AS dep_minute_sin,
    round(cos(2 * pi() * dep_minute / 60), 13) + 0 AS dep_minute_cos,
    round(sin(2 * pi() * arr_hour / 24), 13) + 0 AS arr_hour_sin,
    round(cos(2 * pi() * arr_hour / 24), 13) + 0 AS arr_hour_cos,
    round(sin(2 * pi() * arr_minute / 60), 13) + 0 AS arr_minute_sin,
    round(cos(2 * pi() * arr_minute / 60), 13) + 0 AS arr_minute_cos
FROM clocked
