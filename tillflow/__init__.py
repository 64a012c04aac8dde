"""Tillflow: incremental loading, cleaning and analytics for an online shop, on PySpark."""

from tillflow.session import configure, local_session
from tillflow.sources.shop import Shop
from tillflow.storage.lake import Lake

__all__ = ["Lake", "Shop", "configure", "local_session"]
