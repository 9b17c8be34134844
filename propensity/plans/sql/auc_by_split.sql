SELECT * FROM @split_aucs
