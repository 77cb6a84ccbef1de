SELECT request_id,
    if(dep < 100, dep, dep // 100)::DOUBLE AS dep_hour, (dep % 100)::DOUBLE AS dep_minute,
    if(arr < 100, arr, arr // 100)::DOUBLE AS arr_hour, (arr % 100)::DOUBLE AS arr_minute,
    tier AS carrier_tier, coalesce(tail_num <> 'Unknow', false) AS tail_known
FROM (
    SELECT DISTINCT request_id, unique_carrier, tail_num,
        if(crs_dep_time >= 0, crs_dep_time, NULL) AS dep,
        if(crs_arr_time >= 0, crs_arr_time, NULL) AS arr
    FROM flight_requests
)
LEFT JOIN $model_tiers USING (unique_carrier)
