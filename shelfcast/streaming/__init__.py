"""Structured Streaming jobs: POS ingestion, forecast scoring and category roll-ups.

Each job reads arriving files with a declared schema, keeps its progress in a
checkpoint folder (so a restart resumes without losing or double counting
input) and writes its result as a table.
"""
