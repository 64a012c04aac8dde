"""Read source Avro files with the Avro reader bundled in Spark's jars.

That reader takes directories rather than bytes, skips some file names, expects a single schema, and silently stops
at a truncation. Tasks therefore first validate each container's framing and stage intact files in one scratch
directory per schema. A read succeeds only if the file's record count matches the total declared by its blocks.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillflow.functions.columns import is_not_true, first_matching_label
from tillflow.operators.schemas import union_all
from tillflow.sources import codecs
from tillflow.storage.folder import ScratchFolder
from tillflow.storage.scratch import materialize, get_shared_folder

# Spark ships this class, but registers the short name `avro` only with an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
CODECS = ("null", "deflate", "snappy", "bzip2", "xz", "zstandard")


def decode_avro(
    files_df: DataFrame, build_projection: Callable[[StructType], list[Column]]
) -> DataFrame:
    """Decode Avro into file and record rows, like `records.decode`. `build_projection` maps a schema to columns."""
    spark = files_df.sparkSession
    scratch_folder = ScratchFolder(get_shared_folder(spark) / "scratch")
    metadata_schema = StructType(
        [*files_df.drop("content").schema, *from_arrow_schema(codecs.CONTAINER_SCHEMA)]
    )
    containers_df = materialize(
        files_df.mapInArrow(
            partial(codecs.sort_containers, scratch_folder.url), metadata_schema
        )
    )
    avro_schemas = dict(
        containers_df.select("layout", "avro_schema").dropna().distinct().collect()
    )
    spark_schemas = {
        fingerprint: schema
        for fingerprint, schema_json in avro_schemas.items()
        if (schema := _to_spark_schema(spark, schema_json))
    }

    def read_staged_files(fingerprint: str, schema: StructType) -> DataFrame:
        records_df = spark.read.load(
            f"{scratch_folder.url}/{fingerprint}",
            AVRO_FORMAT,
            schema,
            ignoreCorruptFiles=True,
        )
        position = struct("_metadata.file_block_start", monotonically_increasing_id())
        return records_df.select(
            "_metadata.file_name", position, struct(*build_projection(schema))
        ).toDF("copy", "place", "row")

    file_rows_df = containers_df.withColumn("place", lit(None))
    combined_df = union_all(
        [
            file_rows_df,
            *(read_staged_files(*entry) for entry in sorted(spark_schemas.items())),
        ]
    )
    file_window = Window.partitionBy("copy").orderBy("place")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    error_conditions = {
        "unsupported_avro": ~col("codec").isin(*CODECS)
        | col("layout").isin(list(avro_schemas.keys() - spark_schemas)),
        "broken_avro": is_not_true(
            col("records") == count("place").over(unbounded_window)
        ),
    }
    numbered_df = combined_df.withColumn(
        "finding", first_matching_label(error_conditions)
    ).select(
        *(
            first(name).over(unbounded_window).alias(name)
            for name in ("modified_at", "path")
        ),
        (row_number().over(file_window) - 1).alias("record_no"),
        first("finding").over(unbounded_window).alias("finding"),
        *(["row.*"] if spark_schemas else []),
    )
    return numbered_df.where((col("record_no") == 0) | col("finding").isNull())


def _to_spark_schema(spark: SparkSession, avro_schema: str) -> StructType | None:
    """Convert an Avro record schema to a Spark schema. Return None if it is unsupported or has ambiguous names."""
    apache = spark._jvm.org.apache
    try:
        parsed = apache.avro.Schema.Parser().parse(avro_schema)
        converted = json.loads(
            apache.spark.sql.avro.SchemaConverters.toSqlType(parsed).dataType().json()
        )
    except (Py4JJavaError, PySparkException):
        return None
    if "fields" not in converted:
        return None
    schema = StructType.fromJson(converted)
    return (
        schema
        if len({name.lower() for name in [*schema.names, "_metadata"]}) > len(schema)
        else None
    )
