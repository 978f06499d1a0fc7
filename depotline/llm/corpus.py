"""Corpus table reads, the holdout split, and bounded sampling for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.grouping import aggregate_by_key
from depotline.session import apply_runtime_settings

FOLDS = 5

# Sampled keys are broadcast, so the sample size is capped.
MAX_SAMPLE_SIZE = 1_000_000


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a Parquet directory."""
    apply_runtime_settings(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Return true for the fixed fifth of ids held out from training, and false for a null id."""
    return (F.crc32(F.col(key).cast("string")) % FOLDS).eqNullSafe(0)


def sample_keys(
    df: DataFrame, key: str, size: int, balance: str | None = None
) -> DataFrame:
    """Deterministically sample ``size`` distinct non-null keys, or all if there are fewer.

    With ``balance``, the sample is stratified by that column: each value gets an equal share,
    limited by its available rows.
    """
    if size > MAX_SAMPLE_SIZE:
        raise ValueError(f"a sample holds at most {MAX_SAMPLE_SIZE} rows, not {size}")
    stratum = F.col(balance) if balance else F.isnotnull(key)
    keys_df = df.select(F.col(key).alias("key"), stratum.alias("stratum")).dropna()
    sizes_df = aggregate_by_key(
        keys_df, ["stratum"], stratum_size=F.approx_count_distinct("key")
    )

    # Ranks are uniform over 0..stratum_size, so each stratum has about t keys ranked below t.
    rank = (F.xxhash64("key") / 2.0**64 + 0.5) * F.col("stratum_size")
    candidates_df = keys_df.join(sizes_df, "stratum").filter(rank <= 2 * size + 100)
    ranked_df = candidates_df.groupBy("key").agg(F.min(rank).alias("turn"))
    return ranked_df.orderBy("turn", "key").limit(size).select(F.col("key").alias(key))


def select_sampled_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the minimum row for each sampled key, including the columns of ``keys_df``."""
    key = keys_df.columns[0]
    joined_df = df.join(F.broadcast(keys_df), key)
    non_key_struct = F.struct(*(name for name in joined_df.columns if name != key))
    return (
        joined_df.groupBy(key)
        .agg(F.min(non_key_struct).alias("row"))
        .select(key, "row.*")
    )
