"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in SQL functions alone.

A text is its lower-cased words, each weighted by how often it occurs. For every sample, each word
draws a rank from gamma variables that depend only on the word, and the least rank wins. Two texts
agree on a sample with the probability of their generalised Jaccard similarity: the sum of the
lesser weights over the sum of the greater.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.operators.grouping import filter_by_keys
from depotline.operators.running import with_preceding_max
from depotline.sources.scratch import materialize, materialize_with_metrics

NUM_SAMPLES = 64

# The least rank is exponential, with the text's total weight as its rate. It lies above this many
# times its mean for two samples in a million. So higher ranks are passed over at first, and the few
# texts that are left without a winner are sampled again in full.
_RANK_HORIZON = 13.0


def fingerprint(
    rows: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """One row per value of ``keys``, with its whole text's ``signature`` of 16-bit samples.

    Equal texts have equal signatures, and all null, empty and blank texts share one. A null key is
    a key like any other. Rows with the same key make one signature, in which each word has its
    greatest weight, so a repeated row changes nothing. Other columns are ignored, and an empty
    table stays empty. A text needs some 20 times its size on the heap.
    """
    names = [f"key_{place}" for place in range(len(keys))]
    texts = rows.select(*keys, text).toDF(*names, "text")
    sampled = _compute_partial_signatures(texts, samples, _RANK_HORIZON)
    return _complete_signatures(sampled, names, lambda _: texts, samples).toDF(
        *keys, "signature"
    )


def estimate_similarity(signature: Column | str, other: Column | str) -> Column:
    """The share of samples on which two signatures agree, which estimates their similarity."""
    agreements = F.array_remove(
        F.zip_with(signature, other, lambda one, two: one == two), False
    )
    return F.size(agreements) / F.size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """A signature as text, with four hexadecimal digits per sample."""
    digits = F.transform(
        signature, lambda mark: F.lpad(F.hex(mark.bitwiseAND(0xFFFF)), 4, "0")
    )
    return F.lower(F.array_join(digits, ""))


def evaluate_edit_sensitivity(
    documents: DataFrame, samples: int = NUM_SAMPLES
) -> DataFrame:
    """Show how well fingerprints tell an edited document from an unrelated one.

    The edit replaces the last quarter of a text by as many leading code points of the next document
    in order of ``doc_id``; after the last comes the first. ``near_edited`` and ``near_next`` are
    the likeness to those two. A null text counts as empty, and a row without id takes no part. Of
    rows that share an id, the longest text counts, and the greatest of those.
    """
    documents = documents.select("doc_id", "text").filter(F.isnotnull("doc_id"))
    size = F.zeroifnull(F.max(F.length("text"))).alias("n_chars")
    order = materialize(_with_next_doc_id(documents.groupBy("doc_id").agg(size)))

    def fetch(keys: DataFrame) -> DataFrame:
        few = materialize(filter_by_keys(order, keys, ["doc_id"]))
        needed = few.select(F.explode(F.array("doc_id", "next_id")).alias("doc_id"))
        return _versions(
            _with_edits(filter_by_keys(documents, needed, ["doc_id"]), few)
        )

    # Digests and samples come from one job, so that they share its shuffle of the texts.
    pairs = _with_edits(documents, order)
    digests = pairs.select("doc_id", F.sha2("edited", 256).alias("edited_sha256"))
    sampled = _compute_partial_signatures(
        _versions(pairs), samples, _RANK_HORIZON
    ).join(digests, "doc_id")
    versions = _complete_signatures(
        sampled, ["doc_id", "edits"], fetch, samples
    ).groupBy(*digests.columns)
    signed = materialize(
        versions.agg(
            F.min_by("signature", "edits").alias("original"),
            F.max_by("signature", "edits").alias("edited"),
        )
    )

    following = signed.select(
        F.col("doc_id").alias("next_id"), F.col("original").alias("next")
    )
    return signed.join(order.join(following, "next_id"), "doc_id").select(
        "doc_id",
        F.col("n_chars").cast("long"),
        "edited_sha256",
        signature_to_hex("original").alias("fingerprint"),
        signature_to_hex("edited").alias("edited_fingerprint"),
        estimate_similarity("original", "edited").alias("near_edited"),
        estimate_similarity("original", "next").alias("near_next"),
    )


def _with_edits(documents: DataFrame, order: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``edited`` of the documents in ``order``."""
    text = F.coalesce("text", F.lit(""))
    quarter = F.expr("n_chars div 4")
    longest = F.max(F.struct(F.length(text), text.alias("text")))["text"]
    texts = documents.groupBy("doc_id").agg(longest.alias("text"))
    endings = order.join(texts.toDF("next_id", "text"), "next_id").select(
        "doc_id", "n_chars", F.left("text", quarter).alias("ending")
    )
    edited = F.concat(F.left("text", F.col("n_chars") - quarter), "ending")
    return texts.join(endings, "doc_id").select(
        "doc_id", "text", edited.alias("edited")
    )


def _versions(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "doc_id", F.posexplode(F.array("text", "edited")).alias("edits", "text")
    )


def _complete_signatures(
    sampled: DataFrame,
    keys: Sequence[str],
    fetch: Callable[[DataFrame], DataFrame],
    samples: int,
) -> DataFrame:
    """The rows with every ``signature`` whole; ``fetch`` gives at least the texts of some keys."""
    key = F.struct(*keys).alias("key")
    is_open = F.exists("signature", F.isnull)
    signed, measured = materialize_with_metrics(sampled, open=F.count_if(is_open))
    if not measured["open"]:
        return signed
    unsettled = materialize(signed.filter(is_open).drop("signature").select("*", key))
    again = materialize(
        filter_by_keys(fetch(unsettled).select("*", key), unsettled, ["key"])
    )
    exact = _compute_partial_signatures(again.drop("key"), samples, math.inf).select(
        key, "signature"
    )
    return signed.filter(~is_open).union(
        unsettled.join(exact, "key").select(*signed.columns)
    )


def _compute_partial_signatures(
    texts: DataFrame, samples: int, horizon: float
) -> DataFrame:
    """Each key's ``signature``, with a null for a sample that has no rank within the horizon.

    A text's first draw always goes on, so that its key gets a row in any case.
    """
    names = texts.drop("text").columns
    terms = _compute_term_weights(texts)
    draws = terms.withColumn("sample", F.explode(F.lit(list(range(samples)))))

    # Of five uniform numbers, two make r and two make c, both Gamma(2, 1), and one is the phase.
    seed = F.col("term").bitwiseXOR(F.col("sample"))
    first = F.xxhash64(seed)
    second = F.xxhash64(F.bitwise_not(seed))
    draws = draws.withColumns(
        {
            "exp_minus_r": _uniform_from_hash(first, 0, 32)
            * _uniform_from_hash(first, 32, 32),
            "exp_minus_c": _uniform_from_hash(second, 0, 24)
            * _uniform_from_hash(second, 24, 24),
            "phase": _uniform_from_hash(second, 48, 16),
        }
    )
    # The rank is at least c e^-r / weight, and c = -ln v is at least 2 (1 - v) / (1 + v). That
    # spares most words the logarithms.
    u = F.col("exp_minus_r")
    v = F.col("exp_minus_c")
    phase = F.col("phase")
    total = F.col("total_weight")
    is_first = (F.col("sample") == 0) & (F.col("start") == 0)
    may_win = 2 * (1 - v) * u * total <= (1 + v) * F.col("weight") * horizon
    contenders = draws.filter(may_win | is_first)

    r, c = -F.log(u), -F.log(v)
    level = F.floor(F.col("log_weight") / r + phase)
    # Coming out of a generator, the rank is computed once instead of again for the filter.
    ranked = contenders.withColumn(
        "rank", F.explode(F.array(c * F.exp(-r * (level - phase + 1))))
    )
    is_near = F.col("rank") * total <= horizon
    winners = ranked.filter(is_near | is_first).groupBy(*names, "sample")
    winners = winners.agg(F.min(F.when(is_near, F.col("rank"))).alias("rank"))

    # A rank is a function of the word and its level, so its hash identifies the two.
    mark = F.when(
        F.isnotnull("rank"), F.shiftright(F.xxhash64("rank"), 48).cast("short")
    )
    marks = [
        F.max(F.when(F.col("sample") == sample, mark)) for sample in range(samples)
    ]
    return winners.groupBy(*names).agg(F.array(*marks).alias("signature"))


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """A row per distinct word of each text. Words are counted inside the row, without a shuffle."""
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\t-\r]", " ")
    hashes = F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))
    no_word = F.xxhash64(F.lit(""))
    texts = texts.withColumn(
        "words", F.sort_array(F.array_remove(hashes, no_word))
    ).drop("text")
    words = F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(no_word))
    texts = texts.withColumn("words", words)

    def end_of_run(word: Column, position: Column) -> Column:
        return F.when(word == F.get("words", position + 1), 0).otherwise(position + 1)

    texts = texts.withColumn(
        "ends", F.array_remove(F.transform("words", end_of_run), 0)
    )
    runs = F.arrays_zip(F.array_distinct("words"), F.array_prepend("ends", 0), "ends")
    terms = texts.withColumn("total_weight", F.size("words"))
    terms = terms.select("*", F.inline(runs).alias("term", "start", "end")).drop(
        "words", "ends"
    )
    terms = terms.filter(F.isnotnull("term")).withColumn(
        "weight", F.col("end") - F.col("start")
    )
    return terms.withColumn("log_weight", F.log("weight"))


def _uniform_from_hash(bits: Column, lowest: int, width: int) -> Column:
    """A number strictly between 0 and 1, from some of the bits of a hash."""
    return (
        F.shiftrightunsigned(bits, lowest).bitwiseAND(2**width - 1) + 0.5
    ) * 2.0**-width


def _with_next_doc_id(sizes: DataFrame) -> DataFrame:
    """Add to ``doc_id`` and ``n_chars`` the ``next_id`` in a circle of ascending ids."""
    row = F.struct("doc_id", "n_chars")
    linked = with_preceding_max(materialize(sizes), [], ["doc_id"], before=row)
    before = F.coalesce("before", linked.agg(F.max(row)).scalar())
    return linked.select(
        before.alias("before"), F.col("doc_id").alias("next_id")
    ).select("before.*", "next_id")
