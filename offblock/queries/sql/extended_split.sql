WITH saved AS (SELECT flight_id, split, label FROM $model_flights),
present AS (SELECT *, coalesce(dep_delay > 30, false)::INT AS label FROM $current_flights),
newcomers AS (
    SELECT flight_id, label,
        row_number() OVER (PARTITION BY label ORDER BY md5('123:' || flight_id)) AS place,
        count(*) OVER (PARTITION BY label) AS added,
        (SELECT count(*) FROM saved WHERE saved.label = present.label) AS earlier
    FROM present ANTI JOIN saved USING (flight_id)
    WHERE crs_elapsed_time IS NOT NULL AND tail_num <> 'Unknow'
)
SELECT flight_id, split, saved.label AS saved_label, present.label
FROM saved JOIN present USING (flight_id)
UNION ALL
SELECT flight_id,
    CASE
        WHEN place <= (3 * (earlier + added) + 5) // 10 - (3 * earlier + 5) // 10 THEN 'test'
        ELSE 'train'
    END,
    label, label
FROM newcomers
