"""tributary: batch and streaming analytics jobs on Spark DataFrames.

The library covers text and word statistics, web-server logs, Q&A user dumps,
mailing-list archives, taxi ride events, car telemetry, trades with customer
versions, and follow graphs. Every job is a function from DataFrames to
DataFrames (or a streaming query), so Catalyst plans the whole pipeline.

Subpackages:

* ``sources``   - readers, parsers and writers for the raw formats.
* ``functions`` - column expressions shared by the jobs (grid cells, tokens...).
* ``operators`` - the batch jobs, grouped by domain.
* ``streaming`` - Structured Streaming jobs and the stateful helpers they use.
* ``plans``     - ready-to-run jobs that read named tables from a folder.
"""

__version__ = "0.1.0"
