"""Operators that prepare a text corpus for language-model training.

Each module holds one operator that works on Spark DataFrames or columns; ``jobs`` applies
them to a folder of tables.
"""
