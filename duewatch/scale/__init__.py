"""Skew-tolerant joins, windows, ranking and graph operations, for data where a hot key holds a third of all rows."""
