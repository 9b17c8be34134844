SELECT model_name, split_name, prior, count(*) AS n, avg((prediction <> label)::INT) AS error_rate,
       avg(label) FILTER (prediction = 1) AS "precision", avg(prediction) FILTER (label = 1) AS recall,
       5 * sum(prediction * label) / greatest(4 * sum(label) + sum(prediction), 1) AS f2
FROM (SELECT *, (score > prior)::INT AS prediction FROM @usable_scores JOIN @model_priors USING (model_name))
GROUP BY model_name, split_name, prior
