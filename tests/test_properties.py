"""Property tests: strict date parsing against a plain-Python rule, and lossless CSV round trips."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions.dates import strict_ymd
from pyspark.sql import types as T

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_ymd(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text, flags=re.ASCII):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d) if y > 0 else None
    except ValueError:
        return None


date_like = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z"),
    st.from_regex(r"\A[ 0-9]{1,5}[-/][0-9]{1,3}[-/ ][0-9]{1,3}( 10:00)?\Z"),
    st.text(alphabet="0123456789- /:T", max_size=12),
)


@SETTINGS
@given(st.lists(date_like, min_size=1, max_size=30))
def test_strict_ymd_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(strict_ymd("d")).collect()]
    assert got == [python_ymd(t) for t in texts]


# Made-up text values: any Unicode including quotes, commas, new lines and padding.
text_value = st.one_of(st.none(), st.text(max_size=20),
                       st.sampled_from(["", "NA", " ", '"', '""', "a,b", "\n", "\r\n", "\x00", "\x00\x00"]))
SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.StringType()),
                       T.StructField("a", T.DecimalType(18, 2))])
