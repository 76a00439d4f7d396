"""Conversion of named boolean conditions to an array of labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when


def true_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Avoids higher-order functions to preserve codegen."""
    empty_array = array().cast("array<string>")
    return concat(
        *[
            when(cond, array(lit(name))).otherwise(empty_array)
            for name, cond in conditions.items()
        ]
    )
