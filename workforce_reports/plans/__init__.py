"""End-to-end jobs, the named queries, their reference SQL and the command line."""
