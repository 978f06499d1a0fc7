"""Bin packing of token sequences into a fixed context length, using minimum bin slack.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from a histogram
of piece lengths. The plan is a short list of packing patterns. Each piece is then ranked among the
pieces of the same length, and its rank determines its slot in a pattern.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.sources.scratch import materialize

SEQUENCE_CAPACITY = 1024

# Token ids are packed as little-endian unsigned integers of this size.
BYTES_PER_ID = 4

_PLACEMENT_SCHEMA = "length long, first_rank long, ranks long, per_sequence long, first_sequence long, offset long"


@dataclass(frozen=True)
class PackingPattern:
    """A layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter[int]
    sequences: int


def split_into_pieces(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    ids_col: str = "packed_ids",
) -> DataFrame:
    """Append ``end_id`` to each document's packed ids and split those longer than ``capacity``.

    Returns one row per 0-based ``piece``, with its ids, their ``length`` and their ``start`` offset
    in the document; other columns are repeated. Only the first piece may be shorter than
    ``capacity``. Null or empty ids produce a single piece containing only ``end_id``.
    """
    end_token = F.lit(end_id.to_bytes(BYTES_PER_ID, "little"))
    terminated = documents.withColumn(
        ids_col, F.coalesce(F.concat(ids_col, end_token), end_token)
    )
    num_tokens = (F.length(ids_col) / BYTES_PER_ID).cast("int")

    def build_piece(stop: Column, index: Column) -> Column:
        length = F.least(stop, F.lit(capacity))
        return F.struct(
            index.alias("piece"),
            (stop - length).cast("long").alias("start"),
            length.cast("long").alias("length"),
            F.substring(
                ids_col, BYTES_PER_ID * (stop - length) + 1, BYTES_PER_ID * length
            ).alias(ids_col),
        )

    pieces = F.transform(
        F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)),
        build_piece,
    )
    passthrough = documents.drop(ids_col, "piece", "start", "length")
    return terminated.select(
        *(f"`{name}`" for name in passthrough.columns), F.inline(pieces)
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it, overwriting any such columns.

    Sequences are numbered from 0 and filled contiguously, to a total ``length`` of at most
    ``capacity``. Every row, including duplicates, is placed exactly once and keeps its other
    columns. Rows whose length is null or outside 1..``capacity`` get nulls. Empty input gives empty
    output.
    """
    row_struct = F.struct("*")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select("length", row_struct.alias("row"))
    )
    length_counts = (
        rows.filter(F.col("length").between(1, capacity)).groupBy("length").count()
    )
    patterns = plan_patterns(dict(length_counts.collect()), capacity)
    placements = rows.sparkSession.createDataFrame(_places(patterns), _PLACEMENT_SCHEMA)

    ranked = _rank_within_length(rows)
    relative_rank = ranked["rank"] - placements["first_rank"]
    join_condition = (
        (ranked["length"] == placements["length"])
        & (relative_rank >= 0)
        & (relative_rank < placements["ranks"])
    )
    # Safe to broadcast: the plan grows with the capacity but only logarithmically with the row count.
    return ranked.join(F.broadcast(placements), join_condition, "left").select(
        "row.*",
        (
            placements["first_sequence"]
            + F.expr("(rank - first_rank) div per_sequence")
        ).alias("sequence_id"),
        (
            placements["offset"]
            + relative_rank % placements["per_sequence"] * placements["length"]
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, ids_col: str = "packed_ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ids and its pieces' start ``offsets``.

    Pieces with a null ``sequence_id`` are dropped.
    """
    return (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            F.expr(f"listagg(`{ids_col}`) WITHIN GROUP (ORDER BY `offset`)").alias(
                ids_col
            ),
            F.sort_array(F.collect_list("offset")).alias("offsets"),
        )
    )


def plan_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Greedily pack ``length_counts[length]`` pieces of each length, minimising each sequence's slack.

    Each sequence starts with the longest remaining piece, which is the hardest to place. A pattern
    stays optimal while enough of its pieces remain, so all its repeats are allocated in one step.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    patterns = []
    while remaining := +remaining:
        longest = next(iter(remaining))
        candidates = remaining.copy()
        candidates[longest] -= 1
        pieces = Counter([longest]) + solve_subset_sum(candidates, capacity - longest)
        num_sequences = min(
            remaining[length] // count for length, count in pieces.items()
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in pieces.items()}
        )
        patterns.append(PackingPattern(pieces, num_sequences))
    return patterns


def solve_subset_sum(available: Mapping[int, int], max_total: int) -> Counter[int]:
    """Select the pieces with the largest total length up to ``max_total``, preferring long ones on ties.

    ``reachable`` is a bitset in which bit ``s`` is set if some subset of the pieces seen so far sums
    to ``s``. Equal pieces are added in groups of 1, 2, 4 and so on (binary splitting), which can be
    combined into any count.
    """
    reachable, mask = 1, (2 << max_total) - 1
    steps = []
    for length in sorted(available, reverse=True):
        remaining = min(available[length], max_total // length)
        group_size = 1
        while remaining and not reachable >> max_total:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _places(patterns: list[PackingPattern]) -> pa.Table:
    """Build the placement table, mapping a rank range to its slots for each pattern and length."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            num_ranks = count * pattern.sequences
            placements.append(
                (length, next_rank[length], num_ranks, count, first_sequence, offset)
            )
            next_rank[length] += num_ranks
            offset += count * length
        first_sequence += pattern.sequences
    struct_type = pa.struct(
        {field.split()[0]: pa.int64() for field in _PLACEMENT_SCHEMA.split(",")}
    )
    return pa.Table.from_struct_array(pa.array(placements, struct_type))


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a 0-based rank within each length, salting to avoid skew from frequent lengths."""
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_id = F.struct("_metadata.file_name", "_metadata.row_index")
    salted = rows.select("length", "row", F.xxhash64(row_id).alias("draw"))
    salted = salted.withColumn("salt", F.pmod("draw", F.lit(num_salts)))

    cumulative_window = Window.partitionBy("length").orderBy("salt")
    first_ranks = (
        salted.groupBy("length", "salt")
        .count()
        .select(
            "length",
            "salt",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("first"),
        )
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    return salted.join(first_ranks, ["length", "salt"], "left").select(
        "length", "row", (F.col("first") + rank_in_salt - 1).alias("rank")
    )
