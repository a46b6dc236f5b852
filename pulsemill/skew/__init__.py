"""Exact joins, ranks and ordered scans for skewed data, where one key may hold most rows."""
