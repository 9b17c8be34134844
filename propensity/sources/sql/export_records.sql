-- The export lines that are usable records, typed.
SELECT line_id, f[1]::BIGINT AS session_id, f[2]::BIGINT AS shop_id,
       f[3]::INT AS administrative, f[4]::DOUBLE AS administrative_duration,
       f[5]::INT AS informational, f[6]::DOUBLE AS informational_duration,
       f[7]::INT AS product_related, f[8]::DOUBLE AS product_related_duration,
       f[9]::DOUBLE AS bounce_rates, f[10]::DOUBLE AS exit_rates, f[11]::DOUBLE AS page_values,
       f[12]::DOUBLE AS special_day, f[13] AS month_name, f[14]::INT AS operating_systems, f[15]::INT AS browser,
       f[16]::INT AS region_code, f[17]::INT AS traffic_type, f[18] AS visitor_type,
       f[19]::BOOLEAN AS weekend, f[20]::BOOLEAN AS revenue
FROM @checked_lines WHERE bad_field IS NULL AND f[1] IS NOT NULL
