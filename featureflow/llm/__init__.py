"""Operators for preparing language-model training data: scoring, archives,
quality rules, near-duplicate removal, source mixing, token counts, packing."""
