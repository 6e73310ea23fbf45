"""Operators that prepare large text collections for training language models.

Each module holds one operator that takes and returns DataFrames;
``churnkit.llm.queries`` applies them to the tables of a data folder.  Nothing
outside this subpackage imports it.
"""
