"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrame to DataFrame that
works on any table with the named columns.  ``jobs`` applies them to a folder
of tables.
"""
