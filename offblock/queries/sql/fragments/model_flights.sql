-- The usable flights with their label and split.
SELECT *,
    CASE
        WHEN row_number() OVER (PARTITION BY label ORDER BY md5('123:' || flight_id), flight_id)
            <= (3 * count(*) OVER (PARTITION BY label) + 5) // 10 THEN 'test'
        ELSE 'train'
    END AS split
FROM (
    SELECT *, coalesce(dep_delay > 30, false)::INT AS label
    FROM flights
    WHERE crs_elapsed_time IS NOT NULL AND tail_num <> 'Unknow'
)
