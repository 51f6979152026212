"""Ready-to-run jobs over named tables in a data folder.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``<data_dir>/<table>.parquet`` and returns the result DataFrame. Where a
job's purpose includes storing its output, it writes to a fresh folder below
the session's shared folder and returns the stored table. The ``*_SQL``
constants state the same results in plain SQL over the same tables, for
cross-checking with another engine.
"""
