"""Operators that prepare text for language-model training.

Each module holds one operator as plain functions on DataFrames; ``queries`` binds
them to a folder of tables. Nothing else in the library imports this package.
"""
