"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames (documents, pages,
conversations); ``queries`` applies them to the parquet tables of a folder.
Nothing else in the package imports this subpackage.
"""
