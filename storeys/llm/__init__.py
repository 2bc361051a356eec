"""Preparing text corpora for language-model training: filtering, deduplication,
scoring, tokenising, formatting and packing.

Each module holds one operator that takes DataFrames and returns DataFrames;
:mod:`storeys.llm.jobs` applies them to the tables of a data folder.  Nothing
outside this subpackage depends on it.
"""
