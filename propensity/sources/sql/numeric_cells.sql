-- One row per session and numeric predictor; a value that is not finite is null.
SELECT session_id, shop_id, revenue, is_scorable, column_name, column_no,
       CASE WHEN isfinite(numbers[column_no]) THEN numbers[column_no] END AS value
FROM @checked_sessions, @numeric_predictors
