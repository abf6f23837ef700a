"""DataFrame operators: pairs, sampling, quality, validation, judgments, features, models, metrics."""
