"""Column expressions, all built from native Spark functions that run inside the JVM."""
