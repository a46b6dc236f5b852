"""Models trained on historical events. They are fitted by aggregation and applied by joins."""
