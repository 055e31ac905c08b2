"""Operators that turn raw text collections into language-model training data.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them to tables in a folder. Nothing else in the library imports this subpackage.
"""
