SELECT DISTINCT score_id, model_name, session_id,
       if(isfinite(score) AND score BETWEEN 0 AND 1, score >= 0.5, NULL)::INT AS prediction,
       if(isfinite(score) AND score BETWEEN 0 AND 1, score > 0.5, NULL)::INT AS strict_prediction,
       if(label IN (0, 1), ['tn', 'fn', 'fp', 'tp'][1 + 2 * prediction + label], NULL) AS outcome
FROM model_scores
