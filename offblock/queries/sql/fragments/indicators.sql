-- The relation `routes` with the nine carrier and airport indicators.
SELECT routes.*,
    (tier IS NOT DISTINCT FROM 'average')::INT AS carrier_average,
    (tier IS NOT DISTINCT FROM 'popular')::INT AS carrier_popular,
    (tier IS NOT DISTINCT FROM 'unpopular')::INT AS carrier_unpopular,
    (o.size IS NOT DISTINCT FROM 'large_airport')::INT AS origin_large_airport,
    (o.size IS NOT DISTINCT FROM 'medium_airport')::INT AS origin_medium_airport,
    (o.size IS NOT DISTINCT FROM 'small_airport')::INT AS origin_small_airport,
    (d.size IS NOT DISTINCT FROM 'large_airport')::INT AS dest_large_airport,
    (d.size IS NOT DISTINCT FROM 'medium_airport')::INT AS dest_medium_airport,
    (d.size IS NOT DISTINCT FROM 'small_airport')::INT AS dest_small_airport
FROM routes
LEFT JOIN $model_tiers USING (unique_carrier)
LEFT JOIN $airport_sizes o ON o.iata_code = origin
LEFT JOIN $airport_sizes d ON d.iata_code = dest
