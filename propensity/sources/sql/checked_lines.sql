-- Export lines with 20 fields: their texts, and the leftmost field that does not fit its type.
SELECT line_id, list(text ORDER BY field_no) AS f,
       arg_min(name, field_no) FILTER (text IS NOT NULL AND NOT CASE
           WHEN field_no <= 2 THEN is_integer AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN field_no IN (3, 5, 7, 14, 15, 16, 17) THEN is_integer AND try_cast(text AS INT) IS NOT NULL
           WHEN field_no <= 12 THEN is_double AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
           WHEN field_no >= 19 THEN is_boolean
           ELSE true END) AS bad_field
FROM @export_cells GROUP BY line_id
