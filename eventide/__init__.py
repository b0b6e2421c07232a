"""eventide: windowed event aggregates and per-user preference features on Spark.

The package turns text event streams and stored tables into keyed window
counts, sessions, multi-horizon counts, attribute histograms and encoded
feature strings. Every operator is a function from DataFrame to DataFrame
that runs the same way on a batch table and, where Spark allows it, on a
Structured Streaming source.

Subpackages:

* ``sources``   - readers for tables, text files, CSV files, topics and JDBC.
* ``functions`` - column expressions: line parsing, tokenizing, catalog
  cleaning, JSON, feature encoding, local time.
* ``operators`` - windows, sessions, ordinals, watermarks, histograms,
  lookups and tagged bundles.
* ``sinks``     - console / log / discard row sinks, a keyed feature store,
  table appends.
* ``streaming`` - streaming jobs with checkpointed restarts.
* ``plans``     - the end-to-end jobs, one function per job, each taking a
  SparkSession and the folder that holds the input tables.
"""

__version__ = "0.1.0"
