SELECT session_id, split_name FROM @session_splits
