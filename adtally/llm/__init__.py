"""Operators for preparing language-model training data: quality, duplicates, secrets,
licences, tokenizing, chat formatting, packing and vector search.

Every operator takes DataFrames or columns and leaves other columns alone. Nothing
else in the library imports this subpackage.
"""
