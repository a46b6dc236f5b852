"""Pipeline monitoring queries and their reference SQL."""
