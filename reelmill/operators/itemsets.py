"""Frequent itemset mining that aggregates a sum alongside each itemset's support count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, posexplode, size

from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import checkpointed


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets, of any size, whose total basket weight is at least ``min_support``.

    ``baskets`` has ``items`` (a sorted array of distinct strings), ``weight`` and ``total``. The result has
    the same columns, with the last two summed over the baskets containing the itemset. MLlib's FP-growth supports
    neither weights nor sums, and sends all baskets containing a hot item to a single task.

    Each pass extends only the frequent itemsets by one item, so the cost of a large basket depends on its
    frequent subsets rather than on all of its subsets.
    """
    prefixes = baskets.withColumnRenamed("items", "rest").withColumn(
        "items", array().cast("array<string>")
    )
    levels = []
    while True:
        candidates = _extend_itemsets(prefixes)
        frequent = LookupTable(
            _summed(candidates, "items").where(col("weight") >= min_support), ["items"]
        )
        levels.append(frequent.table)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.row_count <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        extensible = frequent.join_onto(candidates.where(size("rest") > 0), "semi")
        prefixes = checkpointed(_summed(extensible, "items", "rest"))


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping only the later items in ``rest``."""
    return prefixes.select("*", posexplode("rest").alias("index", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "weight",
        "total",
    )


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )
