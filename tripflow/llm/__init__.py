"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents or web pages. Texts
are processed whole, every row is covered, and the work is partitioned so that
no task, driver variable or broadcast grows with the collection.
"""
