"""Text preprocessing for language model training: filtering, deduplication, search, archiving and packing.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and handle
edge cases the same way: null text is treated as empty, rows with a null ID are dropped, rows that share an ID count as
one document, other columns are ignored regardless of name, and empty input produces empty output. Invalid UTF-8 bytes
are treated as U+FFFD.
"""
