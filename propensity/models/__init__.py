"""Fitted models: lightweight value objects that produce scoring columns."""
