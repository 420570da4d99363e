"""Operators that clean, deduplicate and mix the text of a training corpus."""
