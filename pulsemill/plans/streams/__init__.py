"""Queries that run streaming jobs, with reference SQL for their expected results."""
