SELECT session_id, shop_id, score, (score >= 1291e-4)::INT AS prediction
FROM @linear_scores JOIN web_sessions USING (session_id) WHERE model_name = 'sparse_net' AND status = 'scored'
