WITH assigned AS $model_flights
SELECT 'flights' AS table_name, count(*) AS row_count,
    count(*) FILTER (dep_delay > 30) AS delayed_rows, 29 AS column_count
FROM flights
UNION ALL
SELECT 'train', count(*), count(*) FILTER (label = 1), 18 FROM assigned WHERE split = 'train'
UNION ALL
SELECT 'test', count(*), count(*) FILTER (label = 1), 18 FROM assigned WHERE split = 'test'
