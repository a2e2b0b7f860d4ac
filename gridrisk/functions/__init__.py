"""Column expressions: numbers, times, zones, distances and risk scores."""
