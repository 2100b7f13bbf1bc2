SELECT source, raw_user, raw_time,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN coalesce(raw_time, '') = '' THEN 'missing_time'
            ELSE 'bad_time' END AS reason
FROM {{shared/feed_rows}}
WHERE user_id IS NULL OR event_ts IS NULL
