"""Column expressions that use only Spark built-in functions, so rows are processed entirely in the JVM."""
