"""Preparing text for language-model training: extraction, cleaning, de-duplication,
decontamination, classification and mixing of large document collections.

Each module holds one operator as a function from DataFrames to a DataFrame; ``queries`` applies
them to the stored tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""
