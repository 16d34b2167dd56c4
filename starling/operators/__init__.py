"""Reusable DataFrame operators: keys and surrogate ids, latest rows per key,
ordered per-key sequences, slowly changing history, sketches and checks."""
