-- Each logged model's share of purchases in train.
SELECT model_name, avg(label) AS prior FROM @usable_scores WHERE split_name = 'train' GROUP BY model_name
