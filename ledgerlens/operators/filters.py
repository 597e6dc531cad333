"""Row filters and projections.

All predicates are built-in column expressions, so Catalyst pushes those on
plain columns into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import strict_ymd

# Operators a query dictionary may use: at least (inclusive) and before
# (exclusive).  A bare value means equality.
SPEC_OPERATORS = ("$gte", "$lt")


def filter_id_below(df: DataFrame, column: str, bound: int) -> DataFrame:
    """Rows whose id is strictly below ``bound``; all columns kept."""
    return df.filter(F.col(column) < F.lit(bound))


def filter_risk(df: DataFrame, threshold: int, column: str = "risk") -> DataFrame:
    """Rows with ``risk >= threshold`` (inclusive); 0 keeps every row."""
    return df.filter(F.col(column) >= F.lit(int(threshold)))


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Half-open range ``start <= column < end`` on a date column."""
    c = F.col(column)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows equal to every given value (an AND of equalities)."""
    cond = F.lit(True)
    for k, v in values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.filter(cond)


def spec_condition(df: DataFrame, query: Mapping[str, object],
                   date_text_fields: Iterable[str] = ()) -> Column:
    """One boolean column for a query dictionary.

    ``{field: value}`` means equality, ``{field: {"$gte": a, "$lt": b}}`` an
    inclusive lower and exclusive upper bound; all conditions are ANDed and an
    empty dictionary matches every row.  Text columns compare as text, so
    ``00123`` is not ``123``.  Fields in ``date_text_fields`` hold
    year-month-day text and compare as dates.  Unknown fields and operators
    raise ``ValueError`` before any data is read.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    date_text_fields = set(date_text_fields)
    cond = F.lit(True)
    for field, rule in query.items():
        if field not in types:
            raise ValueError(f"unknown field in query: {field!r}")
        col = F.col(field)
        if field in date_text_fields:
            col = strict_ymd(col)
        if isinstance(rule, Mapping):
            if not rule:
                raise ValueError(f"empty condition for field {field!r}")
            for op, value in rule.items():
                if op not in SPEC_OPERATORS:
                    raise ValueError(f"unknown operator {op!r} for field {field!r}")
                lit = _literal(value, types[field], field in date_text_fields)
                cond = cond & (col >= lit if op == "$gte" else col < lit)
        elif rule is None:
            cond = cond & col.isNull()
        else:
            cond = cond & (col == _literal(rule, types[field], field in date_text_fields))
    return cond


def _literal(value, dtype, as_date: bool) -> Column:
    if as_date or isinstance(dtype, T.DateType):
        return F.lit(dt.date.fromisoformat(str(value)))
    if isinstance(dtype, T.StringType):
        return F.lit(str(value))
    return F.lit(value).cast(dtype)


def filter_by_spec(df: DataFrame, query: Mapping[str, object],
                   date_text_fields: Iterable[str] = ()) -> DataFrame:
    """Apply a query dictionary (see :func:`spec_condition`) as one filter."""
    return df.filter(spec_condition(df, query, date_text_fields))


def select_fields(df: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Keep ``fields`` in the given order; ``None`` keeps every column."""
    if fields is None:
        return df
    fields = list(fields)
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"unknown fields: {missing}")
    return df.select(*fields)


def keyword_condition(columns: Iterable[str], term: str) -> Column:
    """Any of ``columns`` contains ``term`` ignoring case (Unicode lower case).

    Nulls never match and white space is not trimmed.
    """
    needle = F.lower(F.lit(term))
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    return cond


def keyword_filter(df: DataFrame, term: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows whose searchable text columns contain ``term``, ignoring case.

    Without ``columns``, the searchable columns are those whose field
    metadata sets ``keyword_search``; failing that, every string column.
    """
    if columns is None:
        flagged = [f.name for f in df.schema.fields if f.metadata.get("keyword_search")]
        columns = flagged or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.filter(keyword_condition(columns, term))
