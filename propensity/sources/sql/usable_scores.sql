-- Logged probabilities with a 0/1 label, each once.
SELECT DISTINCT * FROM model_scores WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND label IN (0, 1)
