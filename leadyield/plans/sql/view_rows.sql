-- The rows of the four published views.
-- uses: standard_texts
SELECT view_name, t.* EXCLUDE (dimension)
FROM standard_texts t
JOIN (
    VALUES
        ('all', 'channel_return_v'),
        ('location_count_segment', 'location_count_return_v'),
        ('marketplaces_count', 'marketplaces_count_return_v'),
        ('online_ordering_segment', 'online_ordering_return_v')
) v (dimension, view_name) ON v.dimension = t.dimension
WHERE t.dimension = 'all' OR sales_channel = 'Inbound'
