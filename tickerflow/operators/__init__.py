"""DataFrame operators: staging models, bars, aggregations, dedup and checks."""
