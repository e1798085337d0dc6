"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents or vectors; ``jobs``
applies them to a folder of tables.
"""
