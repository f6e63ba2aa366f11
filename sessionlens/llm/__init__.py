"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames. ``corpus_jobs`` applies each of
them to the tables of a folder.
"""
