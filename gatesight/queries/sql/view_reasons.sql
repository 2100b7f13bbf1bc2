SELECT view_id, view_rank, event_id, explanation
FROM {{refresh_dashboard}}
JOIN {{explanations}} USING (event_id)
