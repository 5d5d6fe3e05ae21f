"""Operators that prepare language-model training data, as Spark jobs."""
