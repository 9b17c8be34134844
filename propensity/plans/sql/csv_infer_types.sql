SELECT file_name, field_no, name AS column_name,
       CASE WHEN count(text) = 0 THEN 'empty' WHEN bool_and(is_boolean) THEN 'boolean'
            WHEN bool_and(is_integer) THEN 'integer' WHEN bool_and(is_double) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(*) - count(text) AS n_null
FROM @export_cells GROUP BY file_name, field_no, name
