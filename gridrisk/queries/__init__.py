"""Predefined queries: each takes a session and an input table directory and returns a DataFrame.

They run the library's jobs on the tables defined in ``gridrisk.sources.tables``. Queries write
only to a new directory under ``spark.checkpoint.dir``, so running one never modifies its input
or a production lake.
"""
