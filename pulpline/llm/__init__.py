"""Operators that prepare text for training language models: filtering, deduplication, scoring, mixing.

Each operator takes and returns DataFrames and reads columns by name, so that documents may
carry further columns. `queries` applies the operators to the tables of a folder.
"""
