"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column

# The delimiter between key fields, and the placeholder for null fields.
KEY_SEPARATOR = "-"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*fields: ColumnOrName, null_as: str = NULL_MARKER) -> Column:
    """Return the MD5 hex digest of the fields concatenated as strings. The key is never null.

    ``null_as=""`` produces legacy keys, which do not distinguish null from an empty string. If keys
    must match another system's, format doubles and timestamps first, as their string forms vary.
    """
    if not fields:
        raise ValueError("a surrogate key needs at least one field")
    null_marker = F.lit(null_as)
    string_fields = [
        F.coalesce(as_column(field).cast("string"), null_marker) for field in fields
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *string_fields))
