SELECT * FROM @tuned_thresholds LEFT JOIN @model_priors USING (model_name)
