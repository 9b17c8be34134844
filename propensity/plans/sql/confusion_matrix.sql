SELECT model_name, split_name, prediction, cells.label,
       count(*) FILTER ((score > 0.5)::INT = prediction AND scores.label = cells.label) AS n
FROM @usable_scores AS scores, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (prediction, label)
GROUP BY model_name, split_name, prediction, cells.label
