"""Operators that turn a corpus of documents into training data.

Each module holds one operator; they take and return DataFrames and keep
every input row accounted for. The functions of ``queries`` apply them to the
tables ``documents``, ``labels`` and ``embeddings`` of a folder.
"""
