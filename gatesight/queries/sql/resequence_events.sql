SELECT *, printf('%06d', event_seq) AS padded_id
FROM (
    SELECT event_id, event_ts,
           row_number() OVER (ORDER BY event_ts NULLS LAST, event_id) - 1 AS event_seq
    FROM access_events
)
