"""Bucket orders, lines and deliveries on the same key to enable shuffle-free joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.grouping import stack
from depotline.sources.scratch import materialize
from depotline.sources.sizes import estimate_input_bytes
from depotline.sources.store import ReplaceBucketed, Store
from depotline.sources.tables import BUCKET_KEY

ORDER_TABLES = ("order_headers", "order_lines", "deliveries")
BYTES_PER_BUCKET = 256 * 1024 * 1024

# Maximum ratio of largest to mean bucket size. Spark can split a skewed shuffle partition, but
# not a skewed bucket.
MAX_SKEW = 4


def bucket_order_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    buckets: int | None = None,
    harmless_rows: int = 1_000_000,
) -> DataFrame:
    """Rewrite orders, lines and deliveries as tables bucketed and sorted by ``order_id``.

    Queries on the store can then join and aggregate these tables by order without a shuffle. A
    table loses its bucketing when a job modifies it. The default is one bucket per core or per
    256 MB of order lines, whichever gives more. A skewed table is skipped if its largest bucket
    would exceed both ``harmless_rows`` and ``MAX_SKEW`` times the mean. Returns bucket statistics
    for each table.
    """
    store = Store(spark, source, target)
    buckets_by_size = estimate_input_bytes(store["order_lines"]) // BYTES_PER_BUCKET
    buckets = buckets or max(spark.sparkContext.defaultParallelism, buckets_by_size)
    max_bucket_rows = F.greatest(
        F.lit(harmless_rows), MAX_SKEW * F.col("row_count") / buckets
    )
    bucket_stats = stack(
        _get_bucket_stats(store, table, buckets) for table in ORDER_TABLES
    )
    bucket_stats = materialize(
        bucket_stats.withColumn(
            "is_bucketed", F.col("largest_bucket") <= max_bucket_rows
        )
    )
    tables_to_bucket = [
        row.table_name for row in bucket_stats.filter("is_bucketed").collect()
    ]
    store.commit(
        *(ReplaceBucketed(table, store[table], buckets) for table in tables_to_bucket)
    )
    return bucket_stats


def _get_bucket_stats(store: Store, table: str, buckets: int) -> DataFrame:
    bucket_sizes = (
        store[table].groupBy(F.pmod(F.hash(BUCKET_KEY), F.lit(buckets))).count()
    )
    return bucket_sizes.agg(
        F.lit(table).alias("table_name"),
        F.lit(buckets).alias("buckets"),
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.zeroifnull(F.max("count")).alias("largest_bucket"),
    )
