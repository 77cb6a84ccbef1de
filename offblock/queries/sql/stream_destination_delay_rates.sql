SELECT make_date(flight_year, flight_month, day_of_month) AS flight_date, dest,
    count(*) AS flights,
    count(*) FILTER (dep_delay > 15) AS late_flights,
    count(*) FILTER (dep_delay > 15) / count(*) AS late_rate
FROM $latest_reports
GROUP BY ALL
