"""Queries that run maintenance jobs, with reference SQL for their expected results."""
