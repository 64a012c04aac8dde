"""Repair rows and validate them against named rules. Rejected rows are tagged with a reason, never dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, when

from tillflow.functions.columns import first_matching_label, total
from tillflow.functions.json_values import to_json_text


def repair_and_validate(
    df: DataFrame, repairs: Mapping[str, Column], rules: Mapping[str, Column]
) -> DataFrame:
    """Apply the column expressions in `repairs`, then validate the repaired rows.

    `reason` is the name of the first matching rejection rule, or null for valid rows. Rejected rows also keep their
    original, unrepaired values as a JSON string in `payload`.
    """
    repaired_df = df.withColumns({**repairs, "payload": struct(*df.columns)})
    validated_df = repaired_df.withColumn("reason", first_matching_label(rules))
    return validated_df.withColumn(
        "payload", when(col("reason").isNotNull(), to_json_text("payload"))
    )


def version_counts(key: str) -> dict[str, Column]:
    """Build reconciliation counts for deduplicated rows: `delivered` = `current` + `superseded` + `without_id`."""
    has_id = col(key).isNotNull()
    return {
        "delivered": total("copies"),
        "current": count_if(has_id),
        "superseded": total(col("copies") - 1, where=has_id),
        "without_id": total("copies", where=~has_id),
    }
