"""DataFrame operators: mart, demand series, features, diagnostics, evaluation, models."""
