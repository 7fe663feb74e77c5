"""Operators for preparing language-model training text at scale.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
a folder of Parquet tables. Nothing else in the library imports this subpackage.
"""
