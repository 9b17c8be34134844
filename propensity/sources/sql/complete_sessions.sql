-- The sessions with a known outcome and no missing predictor.
SELECT * FROM @checked_sessions WHERE is_scorable AND revenue IS NOT NULL
