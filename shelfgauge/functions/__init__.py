"""Column expressions using only Spark built-ins. Invalid data yields null instead of raising."""
