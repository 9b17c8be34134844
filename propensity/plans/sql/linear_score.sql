SELECT * FROM @linear_scores
