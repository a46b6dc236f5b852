"""Queries that fit a model and apply it."""
