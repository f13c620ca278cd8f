"""Operators that prepare text for training language models, at corpus scale."""
