"""Operators for preparing language-model training data.

Each module holds one operator that works on any DataFrame of documents;
``queries`` holds the runnable jobs over a folder of tables.
"""
