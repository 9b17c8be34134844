"""I/O for input tables, CSV formats, saved models and output folders."""
