-- Every event with the figures of its user's history, by plain windows over the whole user.
WITH history AS (
    SELECT *,
           count(*) OVER earlier AS prior_count,
           greatest(1, (seconds - min(seconds) OVER (PARTITION BY user_id)) / 86400)
               AS history_days,
           avg(event_hour) OVER earlier AS mean_hour,
           -- From whole sums: stddev_samp can miss by the last bit, which tips a rule at its limit.
           sqrt((prior_count * sum(event_hour * event_hour) OVER earlier
                 - sum(event_hour) OVER earlier * sum(event_hour) OVER earlier)
                / nullif(prior_count * (prior_count - 1), 0)) AS std_hour,
           count(transfer) OVER earlier AS prior_transfers,
           avg(transfer) OVER earlier AS mean_transfer,
           count(*) OVER last_day - count(*) OVER not_yet AS recent_count,
           count(*) FILTER (source = 'app' AND status = 'fail') OVER last_day
               - count(*) FILTER (source = 'app' AND status = 'fail') OVER not_yet AS failures,
           count(DISTINCT resource) OVER earlier AS distinct_ever,
           count(DISTINCT resource) OVER earlier_today AS distinct_today,
           row_number() OVER (PARTITION BY user_id, resource ORDER BY event_ts, event_id) AS touch,
           row_number() OVER (PARTITION BY user_id, action ORDER BY event_ts, event_id) AS deed,
           CASE WHEN source = 'vpn' THEN lag(country) OVER same_source END AS previous_country,
           CASE WHEN source = 'vpn'
                THEN floor(seconds - lag(seconds) OVER same_source)::BIGINT END AS gap_seconds
    FROM {{shared/events}}
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_ts, event_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           earlier_today AS (PARTITION BY user_id, event_date ORDER BY event_ts, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           last_day AS (PARTITION BY user_id ORDER BY seconds
                        RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW),
           not_yet AS (PARTITION BY user_id, event_ts ORDER BY event_id DESC),
           same_source AS (PARTITION BY user_id, source ORDER BY event_ts, event_id)
)
SELECT *,
       CASE WHEN prior_count < 5 THEN 0
            ELSE abs(event_hour - mean_hour) / greatest(0.5, std_hour) END AS hour_deviation,
       CASE WHEN prior_count < 5 THEN 1
            ELSE recent_count / greatest(1, prior_count / history_days) END AS access_count_ratio,
       CASE WHEN prior_count < 5 THEN 1
            ELSE distinct_today / greatest(1, distinct_ever / history_days)
       END AS distinct_resources_ratio,
       CASE WHEN transfer IS NULL OR prior_transfers < 5 THEN 1
            ELSE transfer / greatest(1, mean_transfer) END AS bytes_ratio,
       CASE WHEN country <> previous_country THEN if(gap_seconds < 7200, 2, 1)
            ELSE 0 END::DOUBLE AS geo_change_score,
       failures::INT AS failed_attempt_count,
       (resource IS NOT NULL AND touch = 1)::INT AS is_first_time_resource,
       CASE WHEN action IS NULL OR prior_count = 0 THEN 0
            ELSE 1 - (deed - 1) / prior_count END AS is_rare_action
FROM history
