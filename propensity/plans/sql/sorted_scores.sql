SELECT score_id, model_name, row_number() OVER (PARTITION BY model_name ORDER BY score, score_id) AS row_no, score,
       score >= threshold AS reaches_threshold, score > prior AS above_prior
FROM @usable_scores LEFT JOIN @tuned_thresholds USING (model_name) LEFT JOIN @model_priors USING (model_name)
WHERE split_name = 'test'
