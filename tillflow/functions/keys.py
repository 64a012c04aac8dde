"""SKU normalisation and deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    regexp_extract,
    trim,
    upper,
)

from tillflow.functions.columns import ColumnOrName, column


def _extract_sku(text: ColumnOrName, digits_pattern: str) -> Column:
    return concat(lit("SKU-"), nullif(regexp_extract(text, digits_pattern, 1), lit("")))


def normalise_sku(text: ColumnOrName) -> Column:
    """Trim, uppercase and strip any `_OLD` suffix. Return null unless the result is `SKU-` plus five digits."""
    return _extract_sku(upper(trim(text)), r"\ASKU-([0-9]{5})(?:_OLD)?\z")


def sku_from_handle(handle: ColumnOrName) -> Column:
    """Convert a storefront handle such as `sku_00126` to `SKU-00126`. Return null for other formats."""
    return _extract_sku(handle, r"\Asku_([0-9]{5})\z")


def stable_id(*parts: ColumnOrName) -> Column:
    """Return the hex MD5 of the colon-joined natural key, which is deterministic across runs and engines."""
    return md5(concat_ws(":", *(column(part).cast("string") for part in parts)))
