"""Prepare, validate and evaluate text-to-SQL data on Apache Spark."""
