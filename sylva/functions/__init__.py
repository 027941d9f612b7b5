"""Column expressions that keep the work inside Spark's JVM code generation."""
