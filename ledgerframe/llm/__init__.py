"""Operators that prepare text corpora for language-model training: cleaning, deduplication, mixing, tokens.

Every operator takes and returns DataFrames. ``queries`` applies them to a folder of tables.
"""
