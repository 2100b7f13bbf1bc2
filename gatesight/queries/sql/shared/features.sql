-- The eight features in their standard order, with their labels and normal upper bounds.
SELECT feature_no, feature, feature_label, normal_bound::DOUBLE AS normal_bound
FROM (VALUES
    (1, 'hour_deviation', 'Hour deviation (z-score)', 1),
    (2, 'access_count_ratio', 'Access count ratio vs. baseline', 1.5),
    (3, 'distinct_resources_ratio', 'Distinct resources ratio', 6),
    (4, 'bytes_ratio', 'Bytes ratio vs. baseline', 2),
    (5, 'geo_change_score', 'Geo change score (0–2)', 0),
    (6, 'failed_attempt_count', 'Failed auth attempts (24h)', 1),
    (7, 'is_first_time_resource', 'First-time resource (0/1)', 0),
    (8, 'is_rare_action', 'Rare action score (0–1)', 0.5)
) AS features(feature_no, feature, feature_label, normal_bound)
