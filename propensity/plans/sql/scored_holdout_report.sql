SELECT model_name, prior, auc AS test_auc, threshold, tp, fp, fn, tn, f2, (fp + fn) / (tp + fp + fn + tn) AS error_rate
FROM @threshold_counts SEMI JOIN @tuned_thresholds USING (model_name, point_no)
JOIN @split_aucs USING (model_name, split_name) LEFT JOIN @model_priors USING (model_name)
WHERE split_name = 'test'
