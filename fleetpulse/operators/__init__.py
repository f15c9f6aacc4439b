"""DataFrame operators: deduplication, filters, aggregates, checks, batching and merges."""
