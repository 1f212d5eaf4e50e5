"""Column expressions built from Spark's built-in functions, so they run inside the JVM."""
