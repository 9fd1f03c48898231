"""Column expression helpers that take column names, run in the JVM and never shuffle."""
