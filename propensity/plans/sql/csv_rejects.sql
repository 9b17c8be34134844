SELECT line_id, file_name, line_no,
       CASE WHEN coalesce(raw_line, '') IN ('', chr(13)) THEN 'blank'
            WHEN f IS NULL THEN 'field_count'
            WHEN bad_field IS NOT NULL THEN 'bad_value'
            ELSE 'no_id' END AS reason,
       bad_field
FROM export_lines LEFT JOIN @checked_lines USING (line_id)
WHERE line_no > 1 AND (bad_field IS NOT NULL OR f[1] IS NULL)
