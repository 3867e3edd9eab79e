"""URL parsing and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.expressions import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|ref|fbclid|gclid)(?:=|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_part(url, 2)


def url_section(url: Column) -> Column:
    """Extract the first directory of the path; empty for a top-level page."""
    return F.regexp_extract(url_path(url), r"^/+([^/]*)/", 1)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, user info, default port, ``www.`` or ``m.`` prefix, repeated and trailing
    slashes, ``index.html``, tracking parameters and fragment, and sorts the remaining parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:.*@)?(?:(?:www|m)\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/++(?:index\.html?)?\z|(?<=/)/++", "")
    query_params = F.filter(
        F.split(_extract_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(url_host(url) != "", F.concat_ws("?", F.concat(host, path), query))


def _extract_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group_index
    )
