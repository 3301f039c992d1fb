"""Preparing text corpora for training language models.

Each module holds one step with its own general interface; ``jobs`` applies the
steps to a folder of tables.
"""
