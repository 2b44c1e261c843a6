"""DataFrame operators: list tokens, vocabularies, readings, encodings, ranks, splits, metrics."""
