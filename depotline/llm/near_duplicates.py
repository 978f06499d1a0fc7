"""Near-duplicate detection: min-max hash LSH finds candidates, and exact Jaccard similarity verifies them.

1. Documents with identical shingle sets are linked to one representative, and only it is processed
   further.
2. Every LSH bucket with multiple members is assigned a leader, the member with the most bucket
   collisions. A leader's buckets form one candidate group, so a pair that shares many bands is
   compared once.
3. Each group is split into cells of bounded size, with the leader replicated to every cell. A task
   compares one cell's texts exactly and emits one link per text instead of all pairs.
4. A multi-cell group may still contain outliers, which are not connected to its leader. It is
   regrouped by prefix filtering on the shingles the leader lacks, which never separates similar texts.
5. In each new group, members outside the largest component are cross-joined with all members, cell
   by cell. Groups with many outliers return to step 3 with their new leader, as long as each
   iteration halves the total size of such groups.

No link between candidates is lost. Runtime is linear in the size of a large cluster of near
duplicates, and likewise for documents that only share a passage.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotline.llm.batches import with_batch_columns
from depotline.llm.min_max_hash import SimilarityConfig
from depotline.operators.components import connected_components
from depotline.operators.grouping import filter_by_keys, aggregate_by_key, stack
from depotline.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_count,
    materialize_with_metrics,
)

DOCUMENTS_PER_CELL = 256

# A group whose outliers fill more than this many cells is considered too large to cross-join.
CROSS_JOIN_CELLS = 2

# When sizing cells, a long document counts as one document per this many shingles.
SHINGLES_PER_PLACE = 2048


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component of similar texts, and that
    document is the one kept. Null or blank texts have no shingles and match nothing. Rows sharing an
    id are treated as one document, which is linked through each of its texts and reports the largest
    shingle count. Rows with a null id are dropped, other columns are ignored, and empty input gives
    empty output. Each text needs about 30 times its size in memory.
    """
    texts = documents.select("doc_id", "text").filter(F.isnotnull("doc_id"))
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        with_batch_columns(texts, "text", similarity.sketch, schema).drop("text")
    )

    non_empty = sketches.filter(F.col("n_shingles") > 0)
    first_aggs = {name: F.first(name) for name in ("n_shingles", "buckets")}
    representatives = materialize(
        aggregate_by_key(non_empty, ["digest"], doc_id=F.min("doc_id"), **first_aggs)
    )
    exact_links = _link_exact_duplicates(non_empty)

    entries = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    groups = _build_candidate_groups(entries, is_open=F.count("*") > 1)
    components = _compute_components(
        [exact_links, *_verify_candidate_links(groups, texts, similarity, cell_size)]
    )

    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(components.toDF("doc_id", "smallest"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.isnull("smallest").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Among rows sharing an id, the one whose text sorts last is kept. Rows with a null id are dropped.
    """
    kept_ids = (
        find_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    kept_rows = documents.join(kept_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    row_struct = F.struct(*(f"`{name}`" for name in documents.columns))
    return (
        kept_rows.select(row_struct.alias("row"), row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each ``doc_id`` to the smallest id with the same shingle set, salting to avoid skew."""
    num_salts = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(num_salts)).alias("salt")
    salted = sketches.select("doc_id", "digest", salt)
    root = F.min(F.min("doc_id")).over(Window.partitionBy("digest")).alias("root")
    return salted.join(salted.groupBy("digest", "salt").agg(root), ["digest", "salt"])


def _build_candidate_groups(entries: DataFrame, is_open: Column) -> DataFrame:
    """Return ``leader`` and member ``doc_id`` rows, with each bucket matching ``is_open`` in one group."""
    collision_count = F.when(is_open, F.count("*") - 1)
    shared_buckets = aggregate_by_key(
        entries, ["bucket"], mates=collision_count
    ).filter(F.col("mates") > 0)
    entries = materialize(entries.join(shared_buckets.hint("shuffle_hash"), "bucket"))

    # The member with the most collisions across all bands is closest to the others' common source text.
    collision_totals = aggregate_by_key(entries, ["doc_id"], standing=F.sum("mates"))
    leader = F.max_by("doc_id", F.struct("standing", "doc_id"))
    leaders = aggregate_by_key(
        entries.join(collision_totals, "doc_id"), ["bucket"], leader=leader
    )
    members = entries.join(leaders, "bucket").groupBy("leader", "doc_id")
    return materialize(members.agg(F.max("n_shingles").alias("n_shingles")))


def _verify_candidate_links(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> list[DataFrame]:
    """Return links from ``doc_id`` to ``root`` that connect all similar texts within each group."""
    candidates = groups.select("doc_id").hint("shuffle_hash")
    texts = materialize(texts.join(candidates, "doc_id", "left_semi").distinct())

    links, prev_oversized_count = [], math.inf
    while True:
        members = materialize(_split_into_parts(groups, cell_size))
        is_outlier = (F.col("parts") > 1) & (F.col("root") != F.col("leader"))
        cell_links = _compare_within_cells(_assign_cells(members), texts, similarity)
        cell_links, metrics = materialize_with_metrics(
            cell_links, strays=F.count_if(is_outlier)
        )
        links.append(cell_links)
        refined = (
            _refine_candidate_groups(members, links, texts, similarity)
            if metrics["strays"]
            else None
        )
        if refined is None:
            return links

        is_oversized = F.col("strays") > CROSS_JOIN_CELLS * cell_size
        refined, metrics = materialize_with_metrics(
            refined, crowded=F.count_if(is_oversized)
        )
        is_last_iteration = not 0 < metrics["crowded"] <= prev_oversized_count / 2
        cross_cells = _build_cross_join_cells(
            refined if is_last_iteration else refined.filter(~is_oversized), cell_size
        )
        links.append(materialize(_compare_within_cells(cross_cells, texts, similarity)))
        if is_last_iteration:
            return links
        groups = refined.filter(is_oversized)[groups.columns]
        prev_oversized_count = metrics["crowded"]


def _refine_candidate_groups(
    members: DataFrame,
    links: list[DataFrame],
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame | None:
    """Regroup the multi-cell groups that still contain outliers, or return None if there are none.

    Each row has the member's ``component``, its group's largest component (``main``), and its
    group's outlier count (``strays``).
    """
    components = _compute_components(links)
    large_groups = _with_component(
        members.filter(F.col("parts") > 1), components, "doc_id", "component"
    )
    large_groups = _with_component(large_groups, components, "leader", "main")
    unresolved, count = materialize_with_count(
        filter_by_keys(
            large_groups, large_groups.filter(_is_outside_main_component()), ["leader"]
        )
    )
    if not count:
        return None
    spans_components = F.min("component") < F.max("component")
    groups = _build_candidate_groups(
        _build_prefix_filter_entries(unresolved, texts, similarity),
        is_open=spans_components,
    )
    groups = _with_component(groups, components, "doc_id", "component")
    component_sizes = groups.groupBy("leader", "component").count()
    main_component = F.max_by("component", F.struct("count", "component"))
    outlier_count = F.sum("count") - F.max("count")
    return groups.join(
        aggregate_by_key(
            component_sizes, ["leader"], main=main_component, strays=outlier_count
        ),
        "leader",
    )


def _compute_components(links: list[DataFrame]) -> DataFrame:
    return connected_components(stack(df.select("doc_id", "root") for df in links))


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    joined = rows.join(components.toDF(node_col, name), node_col, "left")
    return joined.withColumn(name, F.coalesce(name, node_col))


def _is_outside_main_component() -> Column:
    return F.col("component") != F.col("main")


def _build_prefix_filter_entries(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build finer buckets within each group so that an outlier shares one with every similar text.

    The buckets are the prefix shingles from :meth:`SimilarityConfig.prefixes`, with the leader as
    the pivot. One extra bucket holds texts that could be similar through the leader's shingles alone.
    """

    def compute_prefixes(cell: pa.Table) -> pa.Table:
        is_leader = cell["doc_id"].to_numpy() == cell["leader"].to_numpy()
        prefix_columns = similarity.prefixes(cell["text"].combine_chunks(), is_leader)
        return pa.table(
            [*cell.select(base_schema.names).columns, *prefix_columns], schema.names
        )

    base_schema = members.select(
        "leader", "doc_id", "component", "main"
    ).schema.toNullable()
    prefix_schema = StructType.fromDDL(
        "n_shingles long, reach long, prefix array<long>"
    )
    schema = StructType([*base_schema, *prefix_schema])
    cells = (
        _assign_cells(members, "component", "main")
        .join(texts, "doc_id")
        .groupBy("leader", "cell")
    )
    prefixes = materialize(cells.applyInArrow(compute_prefixes, schema))

    size = F.col("n_shingles")
    size_bound = F.col("reach")
    eligible = prefixes.filter(size_bound > 0)
    max_outlier_bound = F.max(F.when(_is_outside_main_component(), size_bound))
    limits = aggregate_by_key(
        eligible, ["leader"], least=F.min(size), most=max_outlier_bound
    )
    passes_size_filter = (
        _is_outside_main_component() & (size_bound >= F.col("least"))
    ) | (size <= F.col("most"))
    by_leader = eligible.join(limits, "leader").filter(passes_size_filter)
    by_shingle = prefixes.withColumn("shingle", F.explode("prefix"))
    bucket = F.xxhash64("leader", "shingle").alias("bucket")
    return stack([by_shingle, by_leader]).select(
        "doc_id", "n_shingles", "component", bucket
    )


def _build_cross_join_cells(groups: DataFrame, cell_size: int) -> DataFrame:
    """Build cells that cross-join all members of a group with those outside its largest component."""
    outliers = groups.filter(_is_outside_main_component())
    members, outliers = materialize_all(
        _split_into_parts(groups, cell_size), _split_into_parts(outliers, cell_size)
    )

    def replicate(
        side: DataFrame, other_side: DataFrame, cell_cols: list[str]
    ) -> DataFrame:
        """Replicate each row of ``side`` once per part that ``other_side`` has in the same group."""
        rows = side.join(
            aggregate_by_key(other_side, ["leader"], other_parts=F.max("parts")),
            "leader",
        )
        rows = rows.withColumn("other", F.explode(_index_range("other_parts")))
        return rows.select("leader", *cell_cols, "doc_id").toDF(
            "leader", "row", "column", "doc_id"
        )

    outlier_cells = replicate(outliers, members, ["part", "other"])
    return outlier_cells.union(replicate(members, outliers, ["other", "part"]))


def _split_into_parts(members: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each group into ``parts`` of about ``cell_size`` and add each member's ``part``."""
    weight = F.greatest(F.col("n_shingles") / SHINGLES_PER_PLACE, F.lit(1))
    num_parts = F.least(F.ceil(F.sum(weight) / cell_size), F.count("*"))
    with_parts = members.join(
        aggregate_by_key(members, ["leader"], parts=num_parts), "leader"
    )
    return with_parts.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))


def _assign_cells(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign each member to the ``cell`` of its part, and replicate the leader to all its group's cells."""
    leader_cells = F.when(F.col("doc_id") == F.col("leader"), _index_range("parts"))
    cell = F.explode(leader_cells.otherwise(F.array("part"))).alias("cell")
    return members.select("leader", "parts", cell, "doc_id", *extra_cols)


def _index_range(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _compare_within_cells(
    placed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each text's ``root`` in its cell: the leader if connected, else its component's smallest id.

    All columns except ``doc_id`` form the cell key. Cells that differ only in the last key column
    are assigned to partitions round-robin, because hash partitioning would put several of a large
    group's full cells in one partition and cause skew.
    """

    def assign_roots(cell: pa.Table) -> pa.Table:
        ids = cell["doc_id"].to_numpy()
        cell = cell.take(np.lexsort([ids, ids != cell["leader"].to_numpy()]))
        root_indices = similarity.components(cell["text"].combine_chunks())
        roots = cell["doc_id"].take(root_indices)
        return cell.drop_columns(["text", "task"]).append_column("root", roots)

    *group_cols, index_col = placed.drop("doc_id").columns
    num_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(
        F.hash(*group_cols) + F.col(index_col).cast("long"), F.lit(num_partitions)
    ).cast("int")
    partitioned = (
        placed.join(texts, "doc_id")
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    cells = partitioned.groupBy("task", *group_cols, index_col)
    return cells.applyInArrow(
        assign_roots, placed.withColumn("root", F.col("doc_id")).schema.toNullable()
    )
