SELECT crs_dep_time // 100 % 24 AS dep_hour,
    count(*) AS flights,
    avg(dep_del30) AS delayed_rate,
    avg(dep_delay) AS mean_dep_delay,
    avg(coalesce(late_aircraft_delay, 0)) AS mean_late_aircraft_delay
FROM $flagged_flights
GROUP BY dep_hour
