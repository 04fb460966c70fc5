"""Operators that prepare text, page, chat and vector collections for model training."""
