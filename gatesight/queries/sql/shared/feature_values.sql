-- Eight rows for each event of the archive and of the feature table.
SELECT *
FROM (
    SELECT is_archived, event_id, user_id, is_anomaly, predicted_anomaly,
           unnest(range(1, 9)) AS feature_no,
           unnest([hour_deviation, access_count_ratio, distinct_resources_ratio, bytes_ratio,
                   geo_change_score, failed_attempt_count, is_first_time_resource, is_rare_action])
               AS feature_value
    FROM (SELECT true AS is_archived, * FROM scored_archive
          UNION ALL BY NAME
          SELECT false AS is_archived, * FROM feature_rows)
)
JOIN {{shared/features}} USING (feature_no)
