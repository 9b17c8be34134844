SELECT session_id,
       administrative, if(isfinite(administrative_duration), administrative_duration, NULL) AS administrative_duration,
       informational, if(isfinite(informational_duration), informational_duration, NULL) AS informational_duration,
       product_related,
       if(isfinite(product_related_duration), product_related_duration, NULL) AS product_related_duration,
       if(isfinite(bounce_rates), bounce_rates, NULL) AS bounce_rates,
       if(isfinite(exit_rates), exit_rates, NULL) AS exit_rates,
       if(isfinite(page_values), page_values, NULL) AS page_values,
       if(isfinite(special_day), special_day, NULL) AS special_day,
       levels[1] AS month_name, operating_systems, browser, region_code, traffic_type,
       nullif(nullif(visitor_type, ''), 'N/A') AS visitor_type, weekend::INT AS weekend,
       if(isfinite(weights), weights, NULL) AS weights, revenue::INT AS revenue
FROM @checked_sessions
