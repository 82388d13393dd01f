"""Preparing text corpora for training language models: tokens, packing, duplicates, filters and mixing.

Every operator takes and returns DataFrames and keeps working when a text is
null or empty, a row is repeated, a table is empty or extra columns are
present; its docstring states what it returns then.
"""
