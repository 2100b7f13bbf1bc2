SELECT *, list_sum([*COLUMNS(* EXCLUDE (event_id))]::INT[])::INT AS flag_count
FROM (
    SELECT event_id,
           (hour_deviation > 2) IS TRUE AS odd_hour,
           (bytes_ratio > 5) IS TRUE AS large_transfer,
           (geo_change_score >= 2) IS TRUE AS quick_country_change,
           (geo_change_score = 1) IS TRUE AS country_change,
           (failed_attempt_count >= 5) IS TRUE AS many_failures,
           (is_first_time_resource = 1) IS TRUE AS new_resource,
           (is_rare_action > 0.9) IS TRUE AS rare_action,
           (access_count_ratio > 3) IS TRUE AS high_activity
    FROM scored_archive
)
