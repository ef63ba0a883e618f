"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator and the report that applies it to the tables in a folder.
Operators take a DataFrame and column names, so they also run on other tables.
"""
