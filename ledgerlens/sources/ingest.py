"""Loading delivered ledger files into the ledger table.

A manifest lists the delivered files: ``source_id``, ``period_id``,
``file_name`` and ``path``.  All new files are read in one job as text (plain
or gzip, chosen by extension), each record is bound to its source through
the file it came from, typed by the declared schema, and appended to the
ledger table.  Records whose values do not parse go to a quarantine table
with the reason.  Sources already in the ledger are skipped, so loading the
same delivery twice adds nothing.

Files whose headers differ in spelling or order are loaded by header name:
their headers are read first, and each distinct header is then read once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.mapping import ColumnMappingError, match_columns
from ledgerlens.schemas import DELIVERED_LEDGER_FILE
from ledgerlens.sources.csv import parse_text, qualified_path, read_csv_with_path, read_headers
from ledgerlens.sources.tables import path_exists

LEDGER_COLUMNS = ["rowid", "source_id", "period_id", "file_name", "txid", "line_no", "company_code",
                  "account", "effective_date", "entry_ts", "amount", "currency", "entered_by",
                  "source_system", "memo"]


def loaded_sources(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Distinct ``source_id`` values already in the ledger table (empty if it does not exist).

    They are kept in a small table inside the ledger's folder, which readers
    of the ledger pass over.  Each call adds the loads that it lacks, reading
    only those, so a load is read for its sources once and the ledger never
    as a whole.  As the list follows from what was loaded, a failure between
    the two cannot make them differ.
    """
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], "source_id string")
    ledger, listed = spark.read.parquet(ledger_path), f"{ledger_path.rstrip('/')}/_sources"
    if "load_id" not in ledger.columns:
        return ledger.select("source_id").distinct()
    if path_exists(spark, listed):
        # One value per load.
        known = [r[0] for r in spark.read.parquet(listed).select("load_id").distinct().collect()]
        ledger = ledger.filter(~F.col("load_id").isin(known))
    ledger.select(F.col("load_id").cast("string"), "source_id").distinct().write.mode("append").parquet(listed)
    return spark.read.parquet(listed).select("source_id").distinct()


def with_parsed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_t_<name>`` typed copies of the text columns and ``_reason``.

    ``_reason`` is ``malformed_line`` for a record with too many or too few
    fields, else names the first typed field whose non-empty text did not
    parse (null when the line loads).  Each value is parsed once; the text
    columns are kept for the quarantine.
    """
    typed = {f"_t_{f.name}": parse_text(f.name, f.dataType) for f in schema.fields
             if not isinstance(f.dataType, T.StringType)}
    out = raw.withColumns(typed)
    reason = F.when(F.col("_malformed").isNotNull(), F.lit("malformed_line")) if "_malformed" in raw.columns else None
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        text = F.col(f.name)
        bad = text.isNotNull() & (text != "") & F.col(f"_t_{f.name}").isNull()
        label = F.lit(f"bad_{f.name}")
        reason = F.when(bad, label) if reason is None else reason.when(bad, label)
    return out.withColumn("_reason", reason if reason is not None else F.lit(None).cast("string"))


def _new_files(spark: SparkSession, manifest: DataFrame, ledger_path: str) -> tuple[list[str], DataFrame | None]:
    """Paths of the files whose source is not loaded yet, and each one's source, period and name by ``_file_path``."""
    new = manifest.join(loaded_sources(spark, ledger_path), "source_id", "left_anti")
    # The file list is metadata (one row per delivered file), like Spark's own file index.
    files = [(r["path"], r["source_id"]) for r in new.select("path", "source_id").collect()]
    if not files:
        return [], None
    by_path = spark.createDataFrame(
        [(qualified_path(spark, p), s) for p, s in files], "_file_path string, source_id string")
    return [p for p, _ in files], broadcast_if_small(new.select("source_id", "period_id", "file_name").join(by_path, "source_id"))


def _load(raw: DataFrame, meta: DataFrame, ledger_path: str, quarantine_path: str, schema: T.StructType) -> DataFrame:
    """Type the delivered text ``raw``, append what parses to the ledger and the rest to the quarantine."""
    load_id = uuid.uuid4().hex
    staged = with_parsed(raw.join(meta, "_file_path"), schema).persist()
    try:
        typed_cols = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"_t_{f.name}").alias(f.name)
                      for f in schema.fields]
        good = staged.filter(F.col("_reason").isNull()).select(
            *typed_cols, "source_id", "period_id", "file_name").select(*LEDGER_COLUMNS)
        load_path = f"{ledger_path.rstrip('/')}/load_id={load_id}"
        bad = staged.filter(F.col("_reason").isNotNull()).select(
            "source_id", "file_name", F.col("_reason").alias("reason"), *[f.name for f in schema.fields])
        # The ledger comes last: once it names a source, a rerun skips that source.
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/load_id={load_id}")
        good.write.mode("overwrite").parquet(load_path)
    finally:
        staged.unpersist()
    return raw.sparkSession.read.parquet(load_path)


def ingest_sources(spark: SparkSession, manifest: DataFrame, ledger_path: str, quarantine_path: str,
                   schema: T.StructType = DELIVERED_LEDGER_FILE) -> DataFrame:
    """Append the lines of new delivered files to the ledger table at ``ledger_path``.

    Returns the lines appended by this call, read back from the table.
    Unparseable lines are appended to ``quarantine_path`` with the source,
    file, reason and the delivered text.  The parsed records are persisted
    between the two writes so the files are read and parsed once.  Each call writes
    its own load folder, so a failed call can simply be rerun: its sources
    are still absent from the ledger.
    """
    paths, meta = _new_files(spark, manifest, ledger_path)
    if not paths:
        return spark.createDataFrame([], _ledger_schema(schema))
    return _load(read_csv_with_path(spark, paths, [f.name for f in schema.fields]), meta, ledger_path, quarantine_path, schema)


def ingest_mapped_sources(spark: SparkSession, manifest: DataFrame, ledger_path: str, quarantine_path: str,
                          schema: T.StructType = DELIVERED_LEDGER_FILE,
                          aliases: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """As :func:`ingest_sources`, for files whose columns differ in order, in the spelling of their names or in number.

    Columns are matched by header name (see
    :func:`ledgerlens.operators.mapping.match_columns`); undeclared ones are
    left out.  A file in which a declared column has no match or several is
    rejected as a whole, and the others still load.  Returns the lines
    appended and the rejected files (``source_id``, ``file_name``,
    ``problem``).  A corrected file can be loaded under the same source id.
    """
    nothing = spark.createDataFrame([], _ledger_schema(schema))
    paths, meta = _new_files(spark, manifest, ledger_path)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(paths, read_headers(spark, paths)):
        by_header.setdefault(header, []).append(path)
    parts, problems = [], []
    for header, files in by_header.items():
        try:
            at = match_columns(header, schema, aliases)
        except ColumnMappingError as error:
            problems += [(qualified_path(spark, p), str(error)) for p in files]
            continue
        raw = read_csv_with_path(spark, files, [f"_{i}" for i in range(len(header))], any_header=True)
        parts.append(raw.select(*[F.col(f"_{i}").alias(name) for name, i in at.items()], "_malformed", "_file_path"))
    rejected = spark.createDataFrame(problems, "_file_path string, problem string")
    rejected = rejected.join(meta, "_file_path").select("source_id", "file_name", "problem") if problems else spark.createDataFrame(
        [], "source_id string, file_name string, problem string")
    if not parts:
        return nothing, rejected
    return _load(reduce(DataFrame.unionByName, parts), meta, ledger_path, quarantine_path, schema), rejected


def _ledger_schema(schema: T.StructType) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    extra = {"source_id": T.StringType(), "period_id": T.LongType(), "file_name": T.StringType()}
    return T.StructType([by_name[c] if c in by_name else T.StructField(c, extra[c]) for c in LEDGER_COLUMNS])
