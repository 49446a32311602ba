"""Column-level rules shared by the jobs, written with built-in Spark functions."""
