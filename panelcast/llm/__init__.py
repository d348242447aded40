"""Operators that turn a table of raw documents into training data for language models.

Each module holds one operator over DataFrames with the columns ``doc_id`` and ``text``;
``queries`` applies them to the tables of a folder. Nothing else in the library imports this
subpackage.
"""
