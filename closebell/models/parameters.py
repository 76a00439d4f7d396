"""Save and load small sets of model parameters or evaluation metrics as JSON."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def save_parameters(spark: SparkSession, path: str, parameters: dict[str, Any]) -> None:
    """Write ``parameters`` as a single JSON object to a new directory. Fails if the path exists."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(parameters))).write.text(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the parameters written by ``save_parameters``."""
    return json.loads(spark.read.text(path).first().value)
