SELECT session_id, row_number() OVER (ORDER BY md5('123:shuffle:' || session_id), session_id) AS row_no
FROM web_sessions
