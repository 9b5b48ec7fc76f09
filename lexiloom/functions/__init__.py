"""Column expressions built entirely from Spark's built-in functions, so they run in the JVM."""
