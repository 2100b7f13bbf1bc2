-- What a user's history looked like after each load week is measured as a user of its own, and
-- stands in for the tables that the statements for features and scores read.
WITH arrivals AS MATERIALIZED (
    SELECT *, date_trunc('week', load_date)::DATE AS load_week
    FROM access_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), as_known AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY event_id, known_in) AS copy_id
    FROM arrivals
    JOIN (SELECT DISTINCT load_week AS known_in FROM arrivals) ON load_week <= known_in
), wanted AS MATERIALIZED (
    FROM as_known QUALIFY known_in IN (load_week, max(known_in) OVER ())
), scores AS (
    WITH access_events AS MATERIALIZED (
        SELECT * REPLACE (copy_id AS event_id, known_in || user_id AS user_id) FROM as_known
    ), feature_rows AS MATERIALIZED (
        FROM {{stream_features}} WHERE event_id IN (SELECT copy_id FROM wanted)
    )
    SELECT wanted.event_id, arg_min(anomaly_score, known_in) AS first_score,
           arg_max(anomaly_score, known_in) AS anomaly_score
    FROM wanted
    JOIN {{score_with_saved_forest}} AS scored ON scored.event_id = copy_id
    GROUP BY ALL
)
SELECT event_id, user_id, event_ts, load_week,
       min(load_week) OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) < load_week
           AS arrived_late,
       first_score, anomaly_score,
       if(first_score > 0.6, if(anomaly_score > 0.6, 'standing', 'withdrawn'),
          if(anomaly_score > 0.6, 'raised', 'none')) AS alert_state
FROM arrivals
JOIN scores USING (event_id)
