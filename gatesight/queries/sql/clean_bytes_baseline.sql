WITH RECURSIVE transfers AS (
    SELECT user_id, transfer::HUGEINT AS size FROM {{shared/events}} WHERE transfer IS NOT NULL
), sweeps AS (
    SELECT user_id, 0 AS sweep, count(*) AS kept, sum(size) AS total
    FROM transfers
    GROUP BY user_id
    HAVING count(*) >= 5
    UNION ALL
    SELECT user_id, sweep + 1, count(*), sum(size)
    FROM sweeps
    JOIN transfers USING (user_id)
    WHERE size * kept <= 5 * greatest(kept, total)
    GROUP BY user_id, sweep, kept
    HAVING count(*) < kept
)
SELECT user_id, max(kept) AS transfer_count, arg_min(total / kept, sweep) AS raw_mean,
       min(kept) AS kept_count, arg_max(total / kept, sweep) AS clean_mean,
       max(sweep) AS round_count
FROM sweeps
GROUP BY user_id
