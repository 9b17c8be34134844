SELECT session_id, shop_id, month_name, revenue
FROM web_sessions ANTI JOIN (SELECT * FROM session_picks WHERE list_name = 'holdout') USING (session_id)
