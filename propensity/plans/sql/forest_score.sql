SELECT session_id, n_votes, score, (score > 0.5)::INT AS prediction
FROM web_sessions LEFT JOIN @forest_scores USING (session_id)
