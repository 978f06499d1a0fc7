"""First-come, first-served atomic allocation for requests that need multiple resources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.numbers import coalesce_zero
from depotline.operators.contention import SERIAL_CLAIMS, fits_in_turn, with_groups
from depotline.operators.first_fit import fold_input
from depotline.operators.grouping import aggregate_by_key, stack
from depotline.operators.running import with_running_sums
from depotline.sources.schemas import QUANTITY_SUM
from depotline.sources.scratch import materialize, materialize_with_metrics


def build_claims(
    df: DataFrame, kind: str, id_cols: list[str], amount: Column, available: Column
) -> DataFrame:
    """Build one claim per row for its ``request_id``, on a resource keyed by one or two columns."""
    first_id, second_id = (
        F.col(name).cast("bigint") for name in (id_cols[0], id_cols[-1])
    )
    resource = F.struct(
        F.lit(kind).alias("kind"), first_id.alias("first"), second_id.alias("second")
    )
    return df.select(
        "request_id",
        resource.alias("resource"),
        amount.cast(QUANTITY_SUM).alias("amount"),
        available.cast(QUANTITY_SUM).alias("available"),
    )


def get_granted_requests(
    claims: DataFrame, serial_claims: int = SERIAL_CLAIMS
) -> DataFrame:
    """Return the ``request_id`` of each request whose claims all fit, evaluated in request order.

    ``claims`` must come from :func:`build_claims`, have positive amounts, and reference a resource
    at most once per request. A rejected request consumes nothing, so its share stays available to
    later requests.

    Each iteration first decides, in parallel, every request whose outcome does not depend on
    earlier undecided ones. The remaining contested requests are split into independent groups,
    which run in parallel and are each processed sequentially. This avoids one iteration per request
    in long dependency chains. A group's claims beyond ``serial_claims`` are deferred to the next
    iteration.
    """
    decision_dfs = []
    while True:
        claims = materialize(claims)
        decisions, metrics = materialize_with_metrics(
            _decide_by_bounds(claims),
            contested=F.sum(F.when(F.isnull("granted"), F.col("claim_count"))),
        )
        decision_dfs.append(decisions)
        if not metrics["contested"]:
            break
        claims = _get_remaining_claims(claims, decisions)
        contested = claims.withColumns(
            fold_input(F.col("available"), 0, F.col("amount"), 0, True)
        )
        if metrics["contested"] <= serial_claims:
            decision_dfs.append(
                _decide_sequentially(contested.withColumn("group", F.lit(0)))
            )
            break
        grouped_claims = materialize(with_groups(materialize(contested)))
        decision_dfs.append(
            _decide_sequentially(_take_earliest_claims(grouped_claims, serial_claims))
        )
        claims = _get_remaining_claims(
            grouped_claims.select(*claims.columns), decision_dfs[-1]
        )
    return stack(decision_dfs).filter("granted").select("request_id")


def _decide_by_bounds(claims: DataFrame) -> DataFrame:
    """Grant requests that fit after all earlier claims and reject those that cannot fit alone.

    ``granted`` is null for all other requests.
    """
    demand_df = with_running_sums(
        claims, ["resource"], ["request_id"], demand=F.col("amount")
    )
    always_fits = F.every(F.col("demand") <= F.col("available"))
    never_fits = F.bool_or(F.col("amount") > F.col("available"))
    return demand_df.groupBy("request_id").agg(
        F.when(always_fits, True).when(never_fits, False).alias("granted"),
        F.count("*").alias("claim_count"),
    )


def _take_earliest_claims(grouped_claims: DataFrame, limit: int) -> DataFrame:
    """Return each group's earliest claims, up to ``limit``, without splitting a request."""
    claim_counts = grouped_claims.groupBy("group", "request_id").count()
    running_counts = with_running_sums(
        claim_counts, ["group"], ["request_id"], so_far=F.col("count")
    )
    return grouped_claims.join(
        running_counts.filter(F.col("so_far") <= limit), "request_id", "left_semi"
    )


def _decide_sequentially(grouped_claims: DataFrame) -> DataFrame:
    claim_results = fits_in_turn(grouped_claims.drop("amount", "available"))
    return materialize(
        claim_results.groupBy("request_id").agg(F.every("fits").alias("granted"))
    )


def _get_remaining_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the undecided claims, with granted amounts subtracted from ``available``."""
    claims = claims.join(
        decisions.select("request_id", "granted"), "request_id", "left"
    )
    granted_totals = aggregate_by_key(
        claims.filter("granted"), ["resource"], taken=F.sum("amount")
    )
    return (
        claims.filter(F.isnull("granted"))
        .join(granted_totals, "resource", "left")
        .withColumn("available", F.col("available") - coalesce_zero("taken"))
        .drop("granted", "taken")
    )
