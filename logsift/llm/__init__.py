"""Operators that prepare text and vectors for training: scoring, cleaning, packing, search."""
