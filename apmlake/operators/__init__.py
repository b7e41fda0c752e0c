"""DataFrame operators: joins, aggregates and report transforms."""
