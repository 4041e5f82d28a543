"""Running results as streams of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changelog(df: DataFrame, count: str = "cnt") -> DataFrame:
    """Turn a running count into change rows: ``+I`` first, then ``-U``/``+U`` pairs."""
    first = F.array(F.struct(F.lit("+I").alias("op"), F.col(count).alias("_c")))
    later = F.array(F.struct(F.lit("-U").alias("op"), (F.col(count) - 1).alias("_c")),
                    F.struct(F.lit("+U").alias("op"), F.col(count).alias("_c")))
    changes = F.when(F.col(count) == 1, first).otherwise(later)
    return df.withColumn("_ch", F.explode(changes)).select(
        "*", F.col("_ch.op").alias("op"), F.col("_ch._c").alias("_new")).drop("_ch", count).withColumnRenamed(
        "_new", count)
