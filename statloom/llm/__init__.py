"""Corpus preparation for language model training: filtering, deduplication, counting and mixing.

Every operator takes a DataFrame of documents with a ``text`` column and returns the same rows with
result columns added. All operators follow these rules:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Duplicate rows are preserved and get the same result. Empty input yields empty output.
* Other columns pass through regardless of name, including nulls. A column that has the same name as
  a result column is overwritten.

Intermediate tables are checkpointed in ``spark.checkpoint.dir``, so a lost executor costs only a
recomputation. Nothing else in the library depends on this package.
"""
