"""Batch and stream operators, each a ``DataFrame -> DataFrame`` function."""
