"""Split rows into training, test and imputation sets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

_TEST_ONE_IN = 5


def row_role(is_labeled: Column, row_id: Column) -> Column:
    """Assign a deterministic split: 'impute' if unlabeled, 'test' for every fifth id, and 'train' otherwise."""
    return (
        when(~is_labeled, "impute")
        .when(row_id % _TEST_ONE_IN == 0, "test")
        .otherwise("train")
        .alias("row_role")
    )


def has_role(role: str) -> Column:
    """Return whether ``row_role`` equals the given role."""
    return col("row_role") == role
