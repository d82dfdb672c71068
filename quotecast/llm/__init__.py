"""Training-data operators: cleaning, deduplication, classification and tokenising of text tables.

Each operator takes and returns DataFrames with ``doc_id`` and ``text`` columns and scales
with the number of partitions, not with one machine. ``jobs`` applies every operator to a
whole table; the modules hold the operators themselves.
"""
