SELECT coalesce(o.size, 'none') AS origin_type, coalesce(d.size, 'none') AS dest_type,
    count(*) AS flights,
    avg(dep_del30) AS delayed_rate,
    avg(dep_delay) AS mean_dep_delay,
    avg(arr_delay) AS mean_arr_delay
FROM $flagged_flights
LEFT JOIN $airport_sizes o ON o.iata_code = origin
LEFT JOIN $airport_sizes d ON d.iata_code = dest
GROUP BY ALL
