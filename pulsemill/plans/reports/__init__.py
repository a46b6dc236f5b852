"""Reporting queries over stored events and their reference SQL."""
