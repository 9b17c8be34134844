SELECT model_name, scored_at::DATE AS score_date,
       count(*) FILTER (score >= 0.5 AND label = 1) AS tp, count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
       count(*) FILTER (score < 0.5 AND label = 1) AS fn, count(*) FILTER (score < 0.5 AND label = 0) AS tn,
       (fp + fn) / count(*) AS error_rate, if(tp > 0, 5 * tp / (5 * tp + 4 * fn + fp), 0) AS f2
FROM @usable_scores GROUP BY model_name, score_date
