"""Join helpers for nullable keys and skewed streams.

Batch joins elsewhere use no hints: Spark broadcasts a side that is below its size threshold, and
adaptive query execution (AQE) handles skew in larger joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality.

    Also useful when ``right_df`` was just aggregated by ``keys``. A regular join would reuse that
    partitioning, which prevents AQE from splitting skewed partitions of ``left_df``.
    """
    key_aliases = {name: f"_right_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Join a static dimension table to facts that are streaming or have very few distinct keys.

    Stateful streaming queries run without AQE, so the join strategy is chosen here. The dimension
    is broadcast if its estimated size is small enough. Otherwise the join is salted: each key's
    facts are distributed over ``num_salts`` buckets by a hash of the ``spread_by`` column.
    """
    size_bytes = dim_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if (size_bytes or 0) <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(dim_df), join_key, how)
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )
