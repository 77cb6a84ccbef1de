SELECT lookup, lookup_key, count(minutes) AS delay_count, avg(minutes) AS mean_delay
FROM (
    SELECT unnest(['origin', 'dest', 'tail_num']) AS lookup,
        unnest([origin, dest, tail_num]) AS lookup_key,
        unnest([dep_delay, arr_delay, dep_delay]) AS minutes
    FROM $current_flights
    WHERE crs_elapsed_time IS NOT NULL AND tail_num <> 'Unknow'
)
GROUP BY ALL
