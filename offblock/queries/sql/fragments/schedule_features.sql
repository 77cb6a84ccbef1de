-- The relation `schedules` with the features that are known before departure.
WITH train AS $training_flights,
routes AS $legacy_calendar
SELECT flight.*,
    ln(distance) AS log_distance,
    coalesce(o.minutes, 0) AS origin_mean_dep_delay,
    coalesce(d.minutes, 0) AS dest_mean_arr_delay,
    coalesce(t.minutes, 0) AS tail_num_mean_dep_delay
FROM $indicators flight
LEFT JOIN (SELECT origin, avg(dep_delay) AS minutes FROM train GROUP BY ALL) o USING (origin)
LEFT JOIN (SELECT dest, avg(arr_delay) AS minutes FROM train GROUP BY ALL) d USING (dest)
LEFT JOIN (SELECT tail_num, avg(dep_delay) AS minutes FROM train GROUP BY ALL) t USING (tail_num)
