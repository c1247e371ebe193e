"""Operators that turn a corpus of documents into training data for language models.

Each module is one operator with a general interface over DataFrames; `queries`
applies them to the tables of a data folder with production parameters.
"""
