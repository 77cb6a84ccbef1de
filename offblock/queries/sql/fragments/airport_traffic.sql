-- Flights per role and airport, ranked from the busiest.
SELECT role, airport, count(*) AS flights,
    row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, airport) AS rank,
    count(*) OVER (PARTITION BY role) AS airports
FROM (UNPIVOT (SELECT origin, dest FROM flights) ON origin, dest INTO NAME role VALUE airport)
GROUP BY role, airport
