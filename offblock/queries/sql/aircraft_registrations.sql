SELECT flight_id, tail_num,
    CASE WHEN NOT starts_with(code, 'UNKNOW') THEN nullif(code, '') END AS registration
FROM (
    SELECT *, upper(regexp_extract(tail_num || ' ', '^ *([A-Za-z0-9]+)[ ,]', 1)) AS code
    FROM flights
)
