"""Short NumPy routines that tasks apply to one bounded block of rows or sums."""
