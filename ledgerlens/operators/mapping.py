"""Mapping input columns onto a declared model."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.csv import parse_text


class ColumnMappingError(ValueError):
    """Model fields missing from the input, or matched by several input columns."""


def normalized_name(name: str) -> str:
    """Column name compared without case, spaces or punctuation (``Effective Date`` = ``effective_date``)."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def match_columns(names: Sequence[str], model: T.StructType, aliases: Mapping[str, str] | None = None) -> dict[str, int]:
    """The position in ``names`` of each of the model's fields.

    A field matches the one name that is equal ignoring case and punctuation,
    or exactly the one in ``aliases[field]``.  Missing or ambiguous fields
    raise :class:`ColumnMappingError` listing all of them.
    """
    aliases = dict(aliases or {})
    index: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        index.setdefault(normalized_name(name), []).append(i)
    chosen, missing, ambiguous = {}, [], []
    for f in model.fields:
        if f.name in aliases:
            found = [i for i, name in enumerate(names) if name == aliases[f.name]]
            label = f"{f.name} (alias {aliases[f.name]!r})"
        else:
            found, label = index.get(normalized_name(f.name), []), f.name
        if not found:
            missing.append(label)
        elif len(found) > 1:
            ambiguous.append(f"{f.name} ({', '.join(names[i] for i in found)})")
        else:
            chosen[f.name] = found[0]
    if missing or ambiguous:
        raise ColumnMappingError(
            "; ".join(filter(None, [missing and f"missing: {', '.join(missing)}",
                                    ambiguous and f"ambiguous: {', '.join(ambiguous)}"])))
    return chosen


def map_columns(df: DataFrame, model: T.StructType, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Select the model's fields from ``df`` by header name (see :func:`match_columns`), typed as the model says.

    Text is parsed with the ``try_*`` rules (strict
    year-month-day dates, unparseable values null); other types are
    try-cast.  Input columns that map to no field are kept after the model's
    fields.  The result is one projection, so it fuses with the scan.
    """
    chosen = match_columns(df.columns, model, aliases)
    cols = []
    for f in model.fields:
        src = df.schema.fields[chosen[f.name]]
        c = F.col(f"`{src.name}`")
        if src.dataType == f.dataType:
            cols.append(c.alias(f.name))
        elif isinstance(src.dataType, T.StringType):
            cols.append(parse_text(c, f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    used = set(chosen.values())
    extras = [F.col(f"`{c}`") for i, c in enumerate(df.columns) if i not in used]
    return df.select(*cols, *extras)
