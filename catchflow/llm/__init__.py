"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; the functions
of :mod:`catchflow.llm.jobs` apply them to whole tables and return one row per
document or page.
"""
