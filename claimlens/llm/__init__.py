"""Operators that prepare text corpora, crawled pages and embeddings for training language models.

Each module holds one operator with a general interface (DataFrames and
parameters in, a DataFrame out) and, at its end, a function of
`(spark, tables_dir)` that applies it to the `documents`, `pages` or
`embeddings` table of a folder and returns a digest of the result.
"""
