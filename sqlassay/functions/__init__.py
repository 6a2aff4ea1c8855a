"""Column expressions. All are row-local and run in the JVM, so they work on both batch and streaming DataFrames."""
