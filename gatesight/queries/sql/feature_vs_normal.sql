SELECT event_id, feature, feature_label, feature_value, normal_bound,
       (feature_value > normal_bound) IS TRUE AS above_normal
FROM {{shared/feature_values}}
WHERE is_archived
