"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""
