"""Shared pieces of the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from ledgerlens.sources.tables import read_table


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, tables, "documents")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; other letters stay as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def hash_fold(column: Column, folds: int) -> Column:
    """The CRC-32 of the column's text modulo ``folds``: a split that never changes between runs."""
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds))


def _groups(batch: pa.Array, rows: int, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of up to ``rows`` values and, for texts, ``size`` bytes, but one value at least."""
    measured = pa.types.is_string(batch.type) or pa.types.is_binary(batch.type)
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64) if measured else None
    i = 0
    while i < len(batch):
        j = min(i + rows, len(batch))
        if measured:
            j = max(i + 1, min(j, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, "right"))))
        yield batch.slice(i, j - i)
        i = j


def texts_udf(start: Callable[[], Callable[[list], list]], returns: str | DataType,
              rows: int = 256) -> Callable[[Column], Column]:
    """An Arrow function of a column that handles a few values at a time (see ``_groups``), to bound its memory.

    ``start`` runs once per task and gives the function from a list of
    values, null included, to the list of their results, so that tables and
    models are set up once.
    """
    spark_type = _parse_datatype_string(returns) if isinstance(returns, str) else returns
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        several = start()
        for batch in batches:
            for part in _groups(batch, rows):
                yield pa.array(several(part.to_pylist()), type=arrow_type)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returnType=spark_type)


def arrays_udf(several: Callable[[pa.Array], pa.Array], returns: str, rows: int = 4096) -> Callable[[Column], Column]:
    """An Arrow function of a column from some values to their results, as arrays; ``_groups`` bounds its memory."""
    spark_type = _parse_datatype_string(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in _groups(batch, rows):
                yield several(part).cast(arrow_type)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returnType=spark_type)


def text_udf(start: Callable[[], Callable], returns: str | DataType) -> Callable[[Column], Column]:
    """As ``texts_udf``, for a function of a single value."""

    def several() -> Callable[[list], list]:
        one = start()
        return lambda values: [one(value) for value in values]

    return texts_udf(several, returns)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of ``separators`` (a character class); null gives none."""
    return F.coalesce(F.array_remove(F.split(text, f"[{separators}]+"), ""), F.array().cast("array<string>"))
