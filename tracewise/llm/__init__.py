"""Preparation of text corpora for language-model training.

Every operator takes DataFrames plus column names and returns DataFrames; the
functions in :mod:`tracewise.llm.jobs` apply them to a folder of tables.
"""
