"""Domain-independent distributed algorithms built on joins and aggregations."""
