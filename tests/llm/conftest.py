import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    *(
        "anchor",
        "bucket",
        "bytes",
        "checksum",
        "count",
        "digest",
        "draw",
        "fingerprint",
        "hashes",
        "host",
        "keep_id",
    ),
    *(
        "kept",
        "label",
        "length",
        "offset",
        "part",
        "pos",
        "row",
        "rule",
        "score",
        "size",
        "spans",
        "start",
        "words",
    ),
)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a three-partition DataFrame from tuples, adding columns to expose name collisions."""

    def build(rows, **dtypes):
        columns = {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(dtypes.items())
        }
        extra_columns = {
            name: pa.array(["extra"] * len(rows), "string")
            for name in CLASHING_NAMES
            if name not in dtypes
        }
        return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)

    return build


@pytest.fixture(scope="session")
def documents(table):
    return lambda rows: table(list(rows), doc_id="int64", text="string")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name, scale="0.01": pq.read_table(
        f"{sample_dir(scale)}/{name}.parquet"
    ).to_pylist()
