"""Preparation of text, page and vector tables for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables of one folder.  Nothing else in the package imports this one.
"""
