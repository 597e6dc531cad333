"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the ledger tables
(``<folder>/<table>.parquet``) plus optional parameters, and returns a
DataFrame.  Jobs that publish write under the session's shared checkpoint
folder (or a path given by the caller) and return what they wrote, read back.
"""
