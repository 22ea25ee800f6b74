"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to
the tables of an export folder.  Nothing else in jobwatch imports this
subpackage.
"""
