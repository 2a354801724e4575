"""End-to-end jobs over a folder of tables, one function per report.

Every job takes ``(spark, base_dir)``: ``base_dir`` is the folder holding the
Parquet tables. Jobs that write output take an optional ``out_dir``; without
one they write under the session's shared checkpoint folder.
"""
