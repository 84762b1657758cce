"""Column expressions built from Spark built-ins; none of them runs Python on executors."""
