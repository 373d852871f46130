"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Spark handles partitioning and shuffling; NumPy and Arrow do the computation within each task, in
batches of a few megabytes of text. A *word* is a run of characters other than ASCII whitespace, and
null text is treated as an empty string. Nothing outside this package depends on it.
"""
