"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames and a ``*_report`` function that
applies it to the ``documents`` (or ``conversations``) table of a folder.
Texts are always processed whole; a NULL text counts as an empty one.
"""
