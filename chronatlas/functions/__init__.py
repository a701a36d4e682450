"""Expression builders. Each takes Spark SQL text, such as a column name, and returns SQL text."""
