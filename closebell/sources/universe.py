"""Read the ticker universe from a text file with one ticker per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from closebell.functions.text import strip_space


def parse_universe(lines: DataFrame) -> DataFrame:
    """Parse (``line_id``, ``line``) rows into distinct tickers with their line count and first line id.

    Lines are trimmed and blank lines are dropped. No other parsing is done: tickers are case-sensitive,
    and a line starting with ``#`` is treated as a ticker, not a comment.
    """
    return (
        lines.select(strip_space(col("line")).alias("ticker"), "line_id")
        .filter(col("ticker") != "")
        .groupBy("ticker")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read the ticker universe from a text file or a folder of text files."""
    lines = spark.read.text(path).toDF("line")
    return parse_universe(lines.withColumn("line_id", monotonically_increasing_id()))
