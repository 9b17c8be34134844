-- Each session's last written record and its number of records.
SELECT * EXCLUDE (line_id), line_id, count(*) OVER (PARTITION BY session_id) AS n_versions
FROM @export_records QUALIFY line_id = max(line_id) OVER (PARTITION BY session_id)
