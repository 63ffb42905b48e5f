"""Operators that turn raw pages, documents and conversations into training data.

Nothing else in the library imports this package.
"""
