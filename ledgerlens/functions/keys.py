"""Stable identifiers derived from content.

Ids are hashes of the values that define a row, never of its position, so
they do not change with partitioning, row order or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(*cols, prefix: str = "") -> Column:
    """SHA-256 over an unambiguous encoding of ``cols``.

    The values are encoded as a JSON array of one-field structs, so a null,
    an empty text and a text containing separators all encode differently.
    Pass timestamps as epoch microseconds (``unix_micros``): JSON renders
    timestamps in the session time zone, which must not change an id.
    """
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.struct(c.alias(f"v{i}")))
    encoded = F.to_json(F.array(*[F.to_json(p, {"ignoreNullFields": "true"}) for p in parts]))
    digest = F.sha2(encoded, 256)
    return F.concat(F.lit(prefix), digest) if prefix else digest


def task_id(analysis_id="analysis_id", analysis_result_id="analysis_result_id",
            transaction_id="transaction_id", row_id="row_id") -> Column:
    """Id of the review task for one line of one run.

    Equal keys give equal ids; the ``tsk-`` prefix keeps them apart from ids
    issued by other systems.
    """
    return content_hash(analysis_id, analysis_result_id, transaction_id, row_id, prefix="tsk-")
