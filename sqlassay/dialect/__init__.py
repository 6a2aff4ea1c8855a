"""Translate the SQLite dialect used by text-to-SQL benchmarks to Spark SQL, preserving its semantics."""
