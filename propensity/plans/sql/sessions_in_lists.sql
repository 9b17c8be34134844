SELECT DISTINCT list_name, session_id, shop_id, month_name, revenue
FROM session_picks JOIN web_sessions USING (session_id)
