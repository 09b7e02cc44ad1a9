"""Column-level helpers: text, JSON, time and binary expressions built from Spark functions."""
