"""Readers, parsers and writers for the raw input and output formats.

Parsers take DataFrames (a text column) rather than paths, so the same code
serves files read with ``spark.read.text``, Parquet columns and streams.
Lines that do not parse are never silently lost: each ingest function marks
them, and the ``split_*`` helpers route them to a quarantine.
"""
