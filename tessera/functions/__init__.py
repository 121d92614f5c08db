"""Column expressions. Built-in Spark expressions wherever one exists."""
