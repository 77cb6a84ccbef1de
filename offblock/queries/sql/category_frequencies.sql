SELECT column_name, category, count(*) AS flights,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place,
    count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM (
    UNPIVOT flights ON unique_carrier, origin, dest, tail_num INTO NAME column_name VALUE category
)
GROUP BY column_name, category
