"""Helpers for replaying stored messages to a streaming job in batches."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.sources.tables import ARRIVAL_ORDER_COLUMNS


def deliver_in_batches(messages: pa.Table, input_dir: Path, num_batches: int):
    """Write the messages to `input_dir` in arrival order, yielding after each batch."""
    messages = messages.sort_by([(name, "ascending") for name in ARRIVAL_ORDER_COLUMNS])
    for batch_no, (start, end) in enumerate(
        pairwise(len(messages) * i // num_batches for i in range(num_batches + 1))
    ):
        pq.write_table(messages[start:end], input_dir / f"{batch_no}.parquet")
        yield
