"""Column-level helpers: calendar parts, rounding, distribution tails,
report formatting and distributed dense ranking."""
