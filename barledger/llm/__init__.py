"""Prepare text corpora for training language models: filter, deduplicate, format and pack.

Nothing else in barledger depends on this package. Its operators share these conventions:

- Input columns are specified by keyword arguments. Other columns never affect a result, regardless
  of their names. Output columns overwrite existing columns with the same name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
