WITH choices AS (
    SELECT selection, places, labelled,
           if(places IS NULL, predicted_anomaly, score_rank <= places) AS selected
    FROM (VALUES ('top_50', 50), ('top_100', 100), ('top_200', 200), ('flagged', NULL))
         AS selections(selection, places)
    LEFT JOIN {{shared/ranking}} ON true
)
SELECT selection, count(*) FILTER (selected) AS selected_count,
       count(*) FILTER (labelled) AS labelled_count,
       count(*) FILTER (selected AND labelled) AS tp,
       count(*) FILTER (selected AND NOT labelled) AS fp,
       count(*) FILTER (NOT selected AND labelled) AS fn,
       count(*) FILTER (NOT selected AND NOT labelled) AS tn,
       tp / coalesce(places, greatest(selected_count, 1)) AS precision_rate,
       tp / greatest(labelled_count, 1) AS recall_rate
FROM choices
GROUP BY selection, places
