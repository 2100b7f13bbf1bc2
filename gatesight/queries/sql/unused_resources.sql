SELECT user_id, resource, owner_area
FROM (SELECT DISTINCT user_id FROM access_events WHERE user_id IS NOT NULL)
CROSS JOIN watched_resources
ANTI JOIN access_events USING (user_id, resource)
