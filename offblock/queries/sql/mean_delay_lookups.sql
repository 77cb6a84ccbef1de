SELECT lookup, lookup_key, avg(minutes) AS mean_delay
FROM (
    SELECT unnest(['origin', 'dest', 'tail_num']) AS lookup,
        unnest([origin, dest, tail_num]) AS lookup_key,
        unnest([dep_delay, arr_delay, dep_delay]) AS minutes
    FROM $training_flights
)
GROUP BY ALL
