"""Preparing text corpora for language-model training: filters, deduplication, tokens, packing.

Every operator takes and returns DataFrames and works on whole texts and all rows.
``queries`` holds one job per operator over a folder of tables.
"""
