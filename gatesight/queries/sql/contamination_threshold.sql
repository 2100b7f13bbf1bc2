WITH positions AS (
    SELECT per_mille, scores, (len(scores) - 1) * (1000 - per_mille) AS thousandths
    FROM (SELECT list(anomaly_score ORDER BY anomaly_score) AS scores FROM scored_archive),
         (VALUES (10), (15), (20)) AS contaminations(per_mille)
), thresholds AS (
    SELECT per_mille, scores[thousandths // 1000 + 1] AS below,
           coalesce(scores[thousandths // 1000 + 2], below) AS above,
           below + (above - below) * (thousandths % 1000 / 1000) AS threshold
    FROM positions
)
SELECT per_mille, threshold, count(event_id) AS flagged_count,
       count(*) FILTER (is_anomaly) AS caught_count,
       caught_count / greatest(flagged_count, 1) AS precision_rate,
       caught_count / (SELECT greatest(count(*), 1) FROM scored_archive WHERE is_anomaly)
           AS recall_rate
FROM thresholds
LEFT JOIN scored_archive ON anomaly_score > threshold
GROUP BY per_mille, threshold
