"""General-purpose DataFrame operations that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.schemas import ColumnTypes, to_ddl

# Session config key and default for the maximum size, in bytes, that :func:`broadcast_if_small` broadcasts.
BROADCAST_LIMIT_KEY = "spark.postlake.broadcastLimit"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20

_RANKING_SALT_BUCKETS = 1024


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits the broadcast limit. Triggers a job, so the input should be cheap to compute."""
    limit_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))).first()[0]
        or 0
    )
    return size_bytes <= limit_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise leave it to be shuffled.

    Without the hint, Spark often detects that one side of a join is small only after it starts shuffling the large
    side. Measuring the size triggers a job, so the input should be cheap to compute.
    """
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, using null-safe equality.

    Also use this to join group aggregates back to their rows. Adaptive query execution only splits a skewed key if
    both sides come directly from a shuffle. A plain equi-join prevents that by reusing the aggregate's partitioning,
    which a null-safe join never does. Spark still broadcasts a side that it finds to be small.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so the optimizer can't inline it into downstream filters."""
    return rows.withColumn(name, F.explode(F.array(value)))


def with_required(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once, and drop the rows where it is null."""
    return with_column_computed_once(rows, name, value).where(F.col(name).isNotNull())


def top_k_per_group(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a one-based ``rank``. ``order_by`` must break all ties.

    No task sorts an entire group. For ``k`` up to the window group limit threshold, Spark keeps ``k`` rows per group
    in each task before the shuffle. For larger ``k``, groups are first reduced within salted buckets.
    """

    def keep_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = keep_top_k(
            rows,
            *group_keys,
            F.pmod(F.xxhash64(*rows.columns), F.lit(_RANKING_SALT_BUCKETS)),
        )
    return keep_top_k(rows, *group_keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a small, possibly empty, metadata DataFrame whose size is known to the optimizer."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
