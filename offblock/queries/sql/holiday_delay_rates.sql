-- A moving holiday is the first such weekday from the given day on.
WITH holidays AS (
    SELECT rule.name AS holiday,
        make_date(year, rule.month, rule.day) AS earliest,
        earliest + coalesce((rule.weekday - isodow(earliest) + 7) % 7, 0)::INT AS holiday_date,
        unnest(range(-3, 4))::INT AS days_after
    FROM (
        SELECT year, unnest([
            {'name': 'new_year', 'month': 1, 'day': 1, 'weekday': NULL},
            {'name': 'memorial_day', 'month': 5, 'day': 25, 'weekday': 1},
            {'name': 'independence_day', 'month': 7, 'day': 4, 'weekday': NULL},
            {'name': 'labor_day', 'month': 9, 'day': 1, 'weekday': 1},
            {'name': 'thanksgiving', 'month': 11, 'day': 22, 'weekday': 4},
            {'name': 'christmas', 'month': 12, 'day': 25, 'weekday': NULL}
        ]) AS rule
        FROM (SELECT DISTINCT flight_year + unnest([0, 1]) AS year FROM flights)
    )
)
SELECT holiday, days_after, count(*) AS flights, avg(dep_del30) AS delayed_rate
FROM $flagged_flights
JOIN holidays ON make_date(flight_year, flight_month, day_of_month) = holiday_date + days_after
GROUP BY holiday, days_after
