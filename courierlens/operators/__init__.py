"""DataFrame operators: dedupe, feature tables, splits, text, metrics, merge."""
