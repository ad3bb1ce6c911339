"""Lenient URL parsing.

Web logs often contain URLs with missing schemes, app schemes or unescaped characters, all of which
``parse_url`` rejects. These functions only extract substrings: they never fail, and they do not
decode, trim or change case. A null URL returns null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column

# Schemes to strip, in order, before extracting the path or host.
WEB_SCHEMES = ("http://", "https://")
HOST_SCHEMES = ("android-app://", "http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, up to the first ``/`` or ``?``, including any port or user name."""
    return _substring_before(
        _substring_before(_strip_schemes(url, HOST_SCHEMES), "/"), "?"
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the leading ``/`` and the query string.

    If the text after the scheme has no ``/`` or ``?``, all of it is treated as the path.
    """
    stripped_url = _strip_schemes(url, WEB_SCHEMES)
    return F.when(
        stripped_url.rlike("[/?]"), F.regexp_extract(stripped_url, "/([^?]*)", 1)
    ).otherwise(stripped_url)


def url_parameter(url: ColumnOrName, name: str, whole_name: bool = False) -> Column:
    """Return the first value of a query parameter, or null if it is missing or empty.

    By default ``name=`` matches anywhere, so ``ref`` also matches ``xref=1``, and the value retains
    any fragment. With ``whole_name``, the name must follow ``?`` or ``&`` and the fragment is ignored.
    """
    if whole_name:
        value = F.regexp_extract(
            _substring_before(url, "#"), rf"[?&]\Q{name}\E=([^&]*)", 1
        )
    else:
        value = _substring_before(F.split_part(url, F.lit(f"{name}="), F.lit(2)), "&")
    return F.nullif(value, F.lit(""))


def _substring_before(text: ColumnOrName, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, 1)


def _strip_schemes(url: ColumnOrName, schemes: Sequence[str]) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = F.replace(stripped_url, F.lit(scheme))
    return stripped_url
