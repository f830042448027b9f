"""DataFrame -> DataFrame transforms: cleaning layers, aggregates, calendar,
intervals, registry history, hierarchies, approximate summaries and models."""
