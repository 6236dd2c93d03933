"""Query plans. Each query is a function ``(spark, tables_dir) -> DataFrame`` that
reads the tables it needs from ``tables_dir`` and returns its result unevaluated,
built from a DataFrame-to-DataFrame function that does the work."""
