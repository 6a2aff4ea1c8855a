"""End-to-end batch jobs that validate their arguments, run operators and publish an output directory."""
