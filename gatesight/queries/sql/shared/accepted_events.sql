SELECT * EXCLUDE (raw_user, raw_time)
FROM {{shared/feed_rows}}
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
