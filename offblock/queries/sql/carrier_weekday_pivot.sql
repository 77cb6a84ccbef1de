SELECT unique_carrier, count(*) AS flights,
    avg(dep_del30) FILTER (day_of_week = 1) AS monday,
    avg(dep_del30) FILTER (day_of_week = 2) AS tuesday,
    avg(dep_del30) FILTER (day_of_week = 3) AS wednesday,
    avg(dep_del30) FILTER (day_of_week = 4) AS thursday,
    avg(dep_del30) FILTER (day_of_week = 5) AS friday,
    avg(dep_del30) FILTER (day_of_week = 6) AS saturday,
    avg(dep_del30) FILTER (day_of_week = 7) AS sunday
FROM $flagged_flights
GROUP BY unique_carrier
