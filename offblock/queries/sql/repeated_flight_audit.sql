SELECT unique_carrier,
    count(*) AS flights,
    count(*) FILTER (record = 1) AS departures,
    count(*) FILTER (record = 2) AS repeated_departures,
    count(*) FILTER (split = 'test' AND trained_on) AS leaked_test_rows
FROM (
    SELECT unique_carrier, split,
        row_number() OVER departure AS record,
        bool_or(split = 'train') OVER departure AS trained_on
    FROM flights LEFT JOIN (SELECT flight_id, split FROM $model_flights) USING (flight_id)
    WINDOW departure AS (
        PARTITION BY unique_carrier, flight_num, origin,
            flight_year, flight_month, day_of_month, crs_dep_time
    )
)
GROUP BY unique_carrier
