"""Preparing text corpora for language-model training: filtering, near-duplicates, tokens, packing, shards.

Every operator takes and returns DataFrames, selects the columns it needs by name (any other
column of its input is ignored), and states in its docstring what nulls, empty texts, ties and
repeated rows give.
"""
