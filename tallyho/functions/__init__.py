"""Column expressions shared by the queries. Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation on the executors."""
