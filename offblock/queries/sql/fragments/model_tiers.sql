-- Carrier codes by popularity, as used by the model.
SELECT tier, unnest(codes) AS unique_carrier
FROM (VALUES
    ('popular', ['WN', 'AA', 'MQ', 'UA', 'OO']),
    ('average', ['DL', 'XE', 'CO', 'US', 'EV', 'NW', 'FL', 'YV', 'B6']),
    ('unpopular', ['OH', '9E', 'AS', 'F9', 'HA', 'AQ'])
) tiers (tier, codes)
