"""Ledger review on Spark.

Load general-ledger and subledger data, validate and score it with transparent
weighted rules, filter and summarise the results, publish them as tables or
files, and route flagged lines to reviewers as tasks without creating the same
task twice.  Every step is a function from DataFrames to a DataFrame; only
sinks and pre-flight checks run Spark actions.

Subpackages:

* ``functions`` - column expressions (dates, risk, links, keys).
* ``sources``   - reading and writing tables and CSV files, file ingestion.
* ``operators`` - filters, joins, aggregations, ordered and graph operators.
* ``plans``     - end-to-end jobs that read a folder of tables and run one
  analysis, report or publication.
* ``streaming`` - Structured Streaming ingestion of the JSON-lines ledger feed.
"""

__version__ = "0.1.0"
