"""Reading the input tables and writing prepared sets.

Tables are parquet files or directories named ``<name>.parquet`` under a
tables folder given by the caller. Scratch output of a job goes to a fresh
folder under the session's ``spark.checkpoint.dir``, which on a cluster is a
shared filesystem every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from screenwise.indicators import INDICATORS, RAW_LABEL, SURVEY_KEY

# Declared schema of the labelled survey table.
SURVEY_SCHEMA = T.StructType(
    [T.StructField(SURVEY_KEY, T.LongType()), T.StructField(RAW_LABEL, T.DoubleType())]
    + [T.StructField(name, T.DoubleType()) for name in INDICATORS]
)

# Declared schema of stored topic records, as a Kafka source yields them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

FEATURE_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one parquet table; with a schema, only the declared columns are read."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "health_survey", SURVEY_SCHEMA)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored topic records."""
    return read_table(spark, tables_dir, "health_messages", RECORD_SCHEMA)


@dataclass(frozen=True)
class FeatureSpec:
    feature: str
    position: int
    kind: str
    min_value: float
    max_value: float


def load_feature_spec(spark: SparkSession, tables_dir: str) -> list[FeatureSpec]:
    """The feature spec in position order.

    Only the rows of the known indicators are read, and each must be there once:
    they are brought to the driver to generate column expressions; data never is.
    """
    df = read_table(spark, tables_dir, "feature_spec", FEATURE_SPEC_SCHEMA)
    rows = df.where(df.feature.isin(*INDICATORS)).dropDuplicates(["feature"]).orderBy("position").collect()
    if len(rows) != len(INDICATORS):
        raise ValueError("feature_spec does not describe every indicator")
    return [FeatureSpec(r.feature, int(r.position), r.kind, float(r.min_value), float(r.max_value)) for r in rows]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header. With a schema, columns are found by their names in the header.

    A column of the schema that the header lacks is an error, as are files whose headers differ.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    types = {f.name: f.dataType for f in schema}
    in_file = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in reader.csv(path).columns])
    return reader.option("enforceSchema", False).schema(in_file).csv(path).select(*schema.names)


def write_csv_table(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column, overwriting what is there."""
    df.write.mode("overwrite").option("header", True).csv(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="screenwise-")  # one machine: driver and tasks share it
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "screenwise-runs", f"{name}-{uuid.uuid4().hex[:12]}")
