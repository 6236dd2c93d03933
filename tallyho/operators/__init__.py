"""DataFrame operators the queries are composed of, beyond Spark's built-ins."""
