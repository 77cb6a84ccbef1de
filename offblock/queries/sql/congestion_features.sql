WITH timed AS (
    SELECT flight_id, origin, dep_delay,
        (make_date(flight_year, flight_month, day_of_month) - DATE '1970-01-01') * 1440
            + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS due
    FROM flights
),
others AS (
    -- The other flight's times, in minutes from when this one is due.
    SELECT own.flight_id, other.dep_delay, other.due - own.due AS due_at,
        other.due - own.due + other.dep_delay AS left_at
    FROM timed AS own
    LEFT JOIN timed AS other ON other.origin = own.origin AND other.flight_id <> own.flight_id
)
SELECT flight_id,
    count(*) FILTER (abs(due_at) <= 60) AS scheduled_nearby,
    count(*) FILTER (left_at >= -240 AND left_at < -60) AS recent_departures,
    avg(dep_delay) FILTER (left_at >= -240 AND left_at < -60) AS recent_mean_delay,
    count(*) FILTER (due_at >= -240 AND due_at < -60 AND coalesce(left_at >= -60, true))
        AS overdue_flights
FROM others
GROUP BY flight_id
