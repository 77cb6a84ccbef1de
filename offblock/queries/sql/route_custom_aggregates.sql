SELECT origin, dest,
    count(*) AS flights,
    count(DISTINCT unique_carrier) AS carriers,
    count(DISTINCT tail_num) AS aircraft,
    avg(dep_del30) AS delayed_rate,
    median(dep_delay) AS median_dep_delay,
    avg(arr_delay) AS mean_arr_delay
FROM $flagged_flights
GROUP BY origin, dest
