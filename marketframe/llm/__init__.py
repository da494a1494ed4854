"""Operators that prepare text for language-model training: filters, near-copies, sharding, packing."""
