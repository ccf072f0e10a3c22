"""DataFrame operators: searches, spatial joins, statistics, loads and requests."""
