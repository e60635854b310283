"""clasp: batch text classification on Apache Spark.

The package reads named datasets and CSV uploads, validates and optionally
cleans their text, labels every row with a supplied model, tags results by
job, and publishes them to partitioned tables, CSV exports and a cross-job
history table.  Every step is a DataFrame transformation, so no corpus has to
fit on one machine.

Sub-packages:

* ``functions``  -- Column -> Column helpers (cleaning, tokens, job ids).
* ``sources``    -- readers for the input tables and CSV file contents.
* ``operators``  -- DataFrame -> DataFrame steps (validation, models, reports).
* ``sinks``      -- partitioned result tables, CSV exports, the history table.
* ``plans``      -- whole jobs and reports over a folder of input tables.
* ``streaming``  -- the inbox stream and its running reports.
"""

__version__ = "0.1.0"
