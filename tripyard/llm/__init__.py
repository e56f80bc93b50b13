"""Text preprocessing for LLM training: extract, filter, deduplicate, tokenize and pack.

Spark handles all partitioning and shuffling. Within a task, Arrow and NumPy process text in
batches of about 1 MB. Nothing outside this subpackage depends on it.
"""
