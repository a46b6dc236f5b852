"""Queries for individual steps of the main jobs and their reference SQL."""
