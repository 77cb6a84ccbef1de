SELECT flight_id, make_date(flight_year, flight_month, day_of_month) AS flight_date,
    dep_del15, arr_del15, dep_del30
FROM $flagged_flights
