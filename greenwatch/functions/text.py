"""String rules for asset routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type folders, in routing priority: a name holding both words is forest.
DATA_TYPES = ("forest", "vegetation")

# Marker of files that are rewritten in place and always downloaded again.
REFRESH_MARKER = "_current_"

PARQUET_MEDIA_TYPE = "application/vnd.apache.parquet"


def basename(path: Column | str) -> Column:
    """Text after the last '/'; a query string stays attached."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def data_type_of(file_name: Column | str, data_types=DATA_TYPES) -> Column:
    """First data type whose name occurs in the lower-cased file name, else NULL."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    lowered = F.lower(file_name)
    expr = F.lit(None).cast("string")
    for name in reversed(data_types):
        expr = F.when(lowered.contains(name), F.lit(name)).otherwise(expr)
    return expr


def data_type_code(file_name: Column | str, data_types=DATA_TYPES) -> Column:
    """1-based position in ``data_types`` of the file's data type, else NULL.

    Same rule as ``data_type_of``; an integer key hashes and compares faster
    than a string in large aggregations, and ``data_type_name`` restores the
    name once rows are aggregated."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    lowered = F.lower(file_name)
    expr = F.lit(None).cast("int")
    for code in range(len(data_types), 0, -1):
        expr = F.when(lowered.contains(data_types[code - 1]), F.lit(code)).otherwise(expr)
    return expr


def data_type_name(code: Column | str, data_types=DATA_TYPES) -> Column:
    """Name of a data type code from ``data_type_code``."""
    code = F.col(code) if isinstance(code, str) else code
    return F.element_at(F.array(*[F.lit(n) for n in data_types]), code)


def code_of(data_type: str, data_types=DATA_TYPES) -> int:
    """The code of a data type name (0, matching nothing, for unknown names)."""
    return data_types.index(data_type) + 1 if data_type in data_types else 0


def is_refreshed(file_name: Column | str) -> Column:
    """Case-sensitive test for the refresh marker (a plain substring, not LIKE)."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.coalesce(file_name.contains(REFRESH_MARKER), F.lit(False))
