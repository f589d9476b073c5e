"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and, at its end, the job
that applies it to the ``documents`` table of a folder. ``text`` holds what they share: fast access
to the bytes and words of Arrow batches.
"""
