-- Every session, with its predictors as lists and whether none of them is missing.
SELECT *,
       [administrative, administrative_duration, informational, informational_duration, product_related,
        product_related_duration, bounce_rates, exit_rates, page_values, special_day]::DOUBLE[] AS numbers,
       [CASE WHEN month_no IS NOT NULL THEN month_name END, operating_systems::TEXT, browser::TEXT,
        region_code::TEXT, traffic_type::TEXT, visitor_type, weekend::INT::TEXT] AS levels,
       len(list_filter(numbers, lambda x: isfinite(x))) = 10 AND list_count(levels) = 7 AS is_scorable
FROM web_sessions LEFT JOIN @declared_months USING (month_name)
