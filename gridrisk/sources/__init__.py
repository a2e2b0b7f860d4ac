"""Data sources and storage: input tables, the data lake, the warehouse and persisted state."""
