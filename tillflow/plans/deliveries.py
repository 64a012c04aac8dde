"""Replay a shop's history to the incremental jobs as the sequence of batches they would have received."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillflow.functions.columns import is_not_true
from tillflow.functions.times import timestamp_literal
from tillflow.ingest.extract import Entity, read_source_rows
from tillflow.sources.shop import Shop
from tillflow.sources.staging import Staging


@dataclass(frozen=True)
class Delivery:
    """Source data available to run `number`, up to and including `cutoff` (all data if `cutoff` is None)."""

    shop: Shop
    number: int
    cutoff: datetime | None

    @property
    def run_date(self) -> date:
        return (self.cutoff or self.shop.as_of).date()

    @property
    def staging(self) -> Staging:
        return self.shop.staging.until(self.cutoff)

    def rows(self, entities: Sequence[Entity]) -> dict[Entity, DataFrame]:
        """Return each entity's source rows up to the cutoff. Rows with an unparseable cursor are always included."""
        source_dfs = {
            entity: read_source_rows(self.shop, entity) for entity in entities
        }
        if self.cutoff is None:
            return source_dfs
        return {
            entity: df.where(
                is_not_true(entity.cursor_time() > timestamp_literal(self.cutoff))
            )
            for entity, df in source_dfs.items()
        }


def last_month_start(shop: Shop) -> datetime:
    """Return the start of the month containing `shop.as_of`, or of the previous month if it is on a month boundary."""
    return (shop.as_of - timedelta(microseconds=1)).replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    )


def plan_deliveries(shop: Shop, *extra_cutoffs: datetime) -> list[Delivery]:
    """Plan an initial load at the start of the last month, one run per extra cutoff, a catch-up run and a rerun."""
    cutoffs = [last_month_start(shop), *extra_cutoffs, None, None]
    return [
        Delivery(shop, run_number, cutoff)
        for run_number, cutoff in enumerate(cutoffs, start=1)
    ]
