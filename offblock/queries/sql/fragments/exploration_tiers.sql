-- Carrier codes by popularity, as used for exploring.
SELECT tier, unnest(codes) AS unique_carrier
FROM (VALUES
    ('highly_popular', ['WN']),
    ('popular', ['AA', 'MQ', 'UA', 'OO', 'DL', 'XE', 'CO']),
    ('unpopular', ['US', 'EV', 'NW', 'FL', 'YV', 'B6', 'OH', '9E', 'AS', 'F9', 'HA', 'AQ'])
) tiers (tier, codes)
