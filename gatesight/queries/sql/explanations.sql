WITH reasons AS (
    SELECT event_id, [phrase FOR phrase IN [
        CASE WHEN hour_deviation > 2 THEN
            printf('login hour is %.1fσ from their norm', floor(hour_deviation * 10 + 0.5) / 10)
        END,
        CASE WHEN bytes_ratio > 5 THEN
            printf('transferred %.0f× their usual bytes', floor(bytes_ratio + 0.5)) END,
        CASE WHEN geo_change_score >= 2 THEN
            'logged in from a new country within 2h of a previous login' END,
        CASE WHEN geo_change_score = 1 THEN 'logged in from an unusual country' END,
        CASE WHEN failed_attempt_count >= 5 THEN
            failed_attempt_count || ' failed auth attempts in 24h' END,
        CASE WHEN is_first_time_resource = 1 THEN
            'accessed a resource they''ve never touched before' END,
        CASE WHEN is_rare_action > 0.9 THEN 'performed an action they almost never do' END,
        CASE WHEN access_count_ratio > 3 THEN
            printf('%.1f× their normal activity rate', floor(access_count_ratio * 10 + 0.5) / 10)
        END
    ] IF phrase IS NOT NULL] AS phrases
    FROM scored_archive
)
SELECT event_id, len(phrases)::INT AS reason_count,
       CASE WHEN reason_count = 0 THEN 'No single feature dominates — flagged by the combination.'
            ELSE 'This event was flagged because the user ' || array_to_string(phrases, '; ') || '.'
       END AS explanation
FROM reasons
