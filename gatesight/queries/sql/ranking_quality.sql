WITH contests AS (
    SELECT pattern, labelled, anomaly_score
    FROM (SELECT DISTINCT anomaly_type AS pattern FROM scored_archive WHERE is_anomaly),
         {{shared/ranking}}
    WHERE pattern IS NOT NULL AND (NOT labelled OR anomaly_type = pattern)
), standings AS (
    SELECT *, count(*) FILTER (NOT labelled) OVER (PARTITION BY pattern) AS negatives,
           count(*) FILTER (NOT labelled) OVER (PARTITION BY pattern, anomaly_score) AS tied,
           count(*) FILTER (NOT labelled) OVER at_least AS negatives_at_least,
           count(*) FILTER (labelled) OVER at_least / count(*) OVER at_least AS precision_here
    FROM contests
    WINDOW at_least AS (PARTITION BY pattern ORDER BY anomaly_score DESC)
)
SELECT pattern AS anomaly_type, count(*) AS positive_count, negatives AS negative_count,
       avg((negatives - negatives_at_least + tied / 2) / nullif(negatives, 0)) AS roc_auc,
       avg(precision_here) AS average_precision
FROM standings
WHERE labelled
GROUP BY ALL
