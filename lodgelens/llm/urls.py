"""Column expressions for parsing URLs. Components that cannot be parsed become empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
)

# The top-level domain, or a common second-level suffix under a country code, such as ``co.uk``.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"


def host_of(url: Column) -> Column:
    """Extract the lowercase host, without userinfo, port or trailing dot."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.lower(F.rtrim(host, F.lit(".")))


def path_of(url: Column) -> Column:
    """Extract the path, without the query string or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def suffix_of(host: Column) -> Column:
    """Extract the host's public suffix, such as ``de`` or ``co.uk``."""
    return F.regexp_extract(host, rf"\.({_SUFFIX_PATTERN})", 1)


def site_of(host: Column) -> Column:
    """Extract the registrable domain (suffix plus one label), or the full host if it has no suffix."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, rf"[^.]+\.{_SUFFIX_PATTERN}", 0), F.lit("")),
        host,
    )
