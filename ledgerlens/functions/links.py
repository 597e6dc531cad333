"""Links to analysis results in the review application."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of a run's risk overview, filled with host, organization, engagement
# and result ids in that order.
RISK_OVERVIEW_LINK = (
    "https://%s/app/organization/%s/engagement/%s/analysis/%s/analyze/risk-overview"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_web_url(url: Column) -> Column:
    scheme = F.lower(F.try_parse_url(url, F.lit("PROTOCOL")))
    return scheme.isin("http", "https") & F.try_parse_url(url, F.lit("HOST")).isNotNull()


def link_host(url) -> Column:
    """Lower-case host of an absolute http(s) URL, else null."""
    url = _col(url)
    return F.when(_is_web_url(url), F.lower(F.try_parse_url(url, F.lit("HOST"))))


def linked_result_id(url) -> Column:
    """Path segment right after the first segment equal to ``analysis``.

    Null when the value is not an absolute http(s) URL, when no segment is
    exactly ``analysis`` (``/app/analysis-list`` has none) or when the next
    segment is missing or empty.  Query and fragment are ignored.
    """
    url = _col(url)
    segments = F.split(F.try_parse_url(url, F.lit("PATH")), "/")
    pos = F.array_position(segments, F.lit("analysis"))
    nxt = F.when(pos > 0, F.try_element_at(segments, (pos + 1).cast("int")))
    return F.when(_is_web_url(url), F.nullif(nxt, F.lit("")))


def result_link(host, organization, engagement, result, template: str = RISK_OVERVIEW_LINK) -> Column:
    """Fill ``template`` with host, organization, engagement and result ids."""
    return F.format_string(template, _col(host), _col(organization), _col(engagement), _col(result))
