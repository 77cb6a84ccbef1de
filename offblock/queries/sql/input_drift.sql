-- A row of nulls, on neither side, gives every column a line even if there are no flights.
WITH profiled AS (
    SELECT flight_id,
        flight_month, day_of_month, day_of_week, crs_dep_time, crs_arr_time, unique_carrier,
        flight_num, tail_num, crs_elapsed_time, origin, dest, distance, taxi_in,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    FROM (
        SELECT * FROM flights
        UNION ALL BY NAME SELECT * FROM $latest_reports ANTI JOIN flights USING (flight_id)
        UNION ALL BY NAME SELECT NULL AS flight_id
    )
),
cells AS (
    SELECT *,
        CASE WHEN type <> 'VARCHAR' THEN try_cast(text AS DOUBLE) END AS v,
        CASE WHEN flight_id IS NOT NULL THEN flight_id IN (SELECT flight_id FROM flights) END AS old
    FROM $flight_cells
),
compared AS (
    SELECT *,
        CASE
            WHEN type = 'VARCHAR' THEN bool_or(old) OVER (PARTITION BY column_name, text)
            ELSE v BETWEEN min(v) FILTER (old) OVER same_column
                AND max(v) FILTER (old) OVER same_column
        END AS seen
    FROM cells
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT column_name,
    avg((text IS NULL)::INT) FILTER (old) AS old_null_fraction,
    avg((text IS NULL)::INT) FILTER (NOT old) AS new_null_fraction,
    avg(v) FILTER (old) AS old_mean,
    avg(v) FILTER (NOT old) AS new_mean,
    count(text) FILTER (NOT old) AS new_values,
    count(text) FILTER (NOT old AND seen IS NOT TRUE) AS unseen_values
FROM compared
GROUP BY column_name
