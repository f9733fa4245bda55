"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with `doc_id` (an integer) and `text` columns. Unless
documented otherwise, null text is treated as empty, each input row produces one output row, other
columns are preserved, and result columns overwrite input columns of the same name. Each task
processes a few megabytes of text at a time, or a single document if that is larger.

Nothing else in the library depends on this package.
"""
