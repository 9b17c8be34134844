WITH latest AS MATERIALIZED (SELECT * EXCLUDE (line_id, n_versions) FROM @latest_records)
SELECT latest.*, stored.weights, if(stored.session_id IS NULL, 'inserted', 'updated') AS change_kind
FROM latest LEFT JOIN web_sessions AS stored ON stored.session_id = latest.session_id
UNION ALL BY NAME
SELECT * EXCLUDE (ended_at), 'kept' AS change_kind FROM web_sessions ANTI JOIN latest USING (session_id)
