WITH loads AS (
    SELECT event_id, load_date = newest AS is_new,
           bool_or(is_new) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS is_affected
    FROM {{shared/events}}, (SELECT max(load_date) AS newest FROM access_events)
)
SELECT event_id, if(is_new, 'inserted', 'restated') AS change_kind, features.* EXCLUDE (event_id)
FROM {{build_features}} AS features
JOIN loads USING (event_id)
WHERE is_affected
