SELECT 'stored' AS origin, * EXCLUDE (ended_at, weights), weights FROM web_sessions
UNION ALL BY NAME
SELECT 'export' AS origin, * EXCLUDE (line_id) FROM @export_records
