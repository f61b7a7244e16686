"""A labelled stand-in of the survey, derived row by row from the orders table.

Each order key gives a SHA-256 digest of ``'health:' || o_orderkey``; its bytes
are mapped to the 21 indicators and a label by fixed thresholds. The values are
invented, but they are deterministic, label-correlated and grow with the table,
which makes them a reproducible workload for splitting, fitting and scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.indicators import INDICATORS, RAW_LABEL, risk_score
from screenwise.sources.tables import read_table


def _byte(i: int) -> Column:
    """Byte i (1-based) of the hex digest column ``_h`` as an int."""
    return F.conv(F.substring(F.col("_h"), 2 * i - 1, 2), 16, 10).cast("int")


def _flag(c: Column) -> Column:
    return c.cast("double")


def health_view(orders: DataFrame) -> DataFrame:
    """``row_id``, the 21 indicators and ``Diabetes_binary``, all doubles but the key."""
    b = {i: _byte(i) for i in range(1, 25)}
    hashed = orders.select(
        F.col("o_orderkey").cast("bigint").alias("row_id"),
        F.sha2(F.concat(F.lit("health:"), F.col("o_orderkey").cast("string")), 256).alias("_h"),
    )
    # Indicator recipe: threshold or modulus of digest bytes, as listed per column.
    values = {
        "HighBP": _flag(b[1] < 110),
        "HighChol": _flag(b[2] < 108),
        "CholCheck": _flag(b[3] < 246),
        "BMI": (15 + b[4] % 16 + b[5] % 16).cast("double"),
        "Smoker": _flag(b[6] < 113),
        "Stroke": _flag(b[7] < 10),
        "HeartDiseaseorAttack": _flag(b[8] < 24),
        "PhysActivity": _flag(b[9] < 194),
        "Fruits": _flag(b[10] < 162),
        "Veggies": _flag(b[11] < 208),
        "HvyAlcoholConsump": _flag(b[12] < 14),
        "AnyHealthcare": _flag(b[13] < 243),
        "NoDocbcCost": _flag(b[14] < 22),
        "GenHlth": (1 + b[15] % 5).cast("double"),
        "MentHlth": F.when(b[16] < 176, 0).otherwise(b[16] % 31).cast("double"),
        "PhysHlth": F.when(b[17] < 160, 0).otherwise(b[17] % 31).cast("double"),
        "DiffWalk": _flag(b[18] < 43),
        "Sex": _flag(b[19] < 113),
        "Age": (1 + b[20] % 13).cast("double"),
        "Education": (1 + b[21] % 6).cast("double"),
        "Income": (1 + b[22] % 8).cast("double"),
    }
    noise = (b[23] % 32 + b[24] % 32).cast("double")
    view = hashed.select("row_id", "_h", *[values[n].alias(n) for n in INDICATORS])
    return view.withColumn(RAW_LABEL, _flag(risk_score() + noise >= 120)).drop("_h")


def read_health_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health_view(read_table(spark, tables_dir, "orders").select("o_orderkey"))
