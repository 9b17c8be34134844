SELECT column_name, level, level_no, n FROM @numbered_levels
