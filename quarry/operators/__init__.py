"""DataFrame operators: joins, aggregates, rankings, profiles, features, metrics and models."""
