"""Column expressions. Except for `trigrams`, all use native Spark functions and run in the JVM."""
