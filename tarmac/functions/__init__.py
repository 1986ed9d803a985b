"""Column expressions: positional splits, strict number reads, JVM double printing."""
