"""Column -> Column functions: scoring, regimes, number formatting, JSON field coercion."""
