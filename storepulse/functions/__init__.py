"""Column expressions: each takes and returns a pyspark Column and runs in the JVM."""
