"""Helpers for quoting identifiers and slugifying text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName

# Regex replacements, applied in order, that convert lowercase text to a slug.
_SLUG_RULES = (
    (r"[ -]+", "_"),
    (r"[^a-z0-9_]+", ""),
    (r"^(?=[0-9])", "_"),
)


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def slugify(text: ColumnOrName) -> Column:
    """Normalize text to a-z, 0-9 and underscores, with no leading digit. The slug may be empty."""
    slug = F.lower(text)
    for pattern, replacement in _SLUG_RULES:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the ``slugify`` rules to a Python string, such as a column name."""
    slug = name.lower()
    for pattern, replacement in _SLUG_RULES:
        slug = re.sub(pattern, replacement, slug)
    return slug
