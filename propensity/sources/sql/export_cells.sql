-- The fields of every export line after the header that has exactly 20; a null field has no text.
WITH lines AS (
    SELECT line_id, file_name, regexp_replace(raw_line, '\r$', '') || ',' AS line
    FROM export_lines WHERE line_no > 1),
fields AS (
    SELECT line_id, file_name, unnest(range(1, 21))::INT AS field_no,
           unnest(regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]+(?:"[^",]*"[^",]*)*|),', 1)) AS field
    FROM lines WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",]+(?:"[^",]*"[^",]*)*|),){20}'))
SELECT line_id, file_name, field_no,
       coalesce(column_name, CASE field_no WHEN 1 THEN 'session_id' WHEN 2 THEN 'shop_id' ELSE 'revenue' END) AS name,
       nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), 'N/A') AS text,
       regexp_full_match(text, '-?[0-9]+') AS is_integer,
       regexp_full_match(text, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
       lower(text) IN ('true', 'false') AS is_boolean
FROM fields LEFT JOIN @predictors ON column_no = field_no - 2
