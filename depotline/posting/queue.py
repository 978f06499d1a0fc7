"""Read pending requests from the queue and record their outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.operators.grouping import stack
from depotline.posting.rules import is_accepted, is_type
from depotline.sources.schemas import conform_to_table
from depotline.sources.store import Append, Change, Store
from depotline.sources.tables import Tables

DECIDED_TABLE = "decided_requests"
DECIDED_SCHEMA = "request_id bigint, request_type string, outcome string, new_id bigint"
REFUSED_TABLE = "refused_requests"


def read_decided_requests(tables: Tables) -> DataFrame:
    """Return the outcome of each decided request and its assigned ``new_id``, if any."""
    return tables.get(DECIDED_TABLE, DECIDED_SCHEMA)


def get_pending_requests(tables: Tables, *request_types: str) -> DataFrame:
    """Return the undecided ``posting_requests`` of the given types, with retries deduplicated."""
    return _filter_pending(tables["posting_requests"], tables, request_types)


def get_pending_and_linked_requests(tables: Tables, *request_types: str) -> DataFrame:
    """Like :func:`get_pending_requests`, plus ``linked_requests`` with ids not already queued."""
    queue = conform_to_table(tables["posting_requests"], "linked_requests")
    if tables.has_files("linked_requests"):
        queue = stack(
            [queue, tables["linked_requests"].join(queue, "request_id", "left_anti")]
        )
    return _filter_pending(queue, tables, request_types)


def commit_decisions(
    store: Store,
    job_name: str,
    decisions: DataFrame,
    report_cols: Sequence[Column | str],
    *changes: Change,
) -> DataFrame:
    """Write the decisions and their changes in one commit, and return all of the job's outcomes.

    The ``report_cols`` of each request are appended to ``<job_name>_outcomes``, and refused
    requests are stored in full in ``refused_requests``.
    """
    outcomes_table = f"{job_name}_outcomes"
    new_id = F.col("new_id") if "new_id" in decisions.columns else F.lit(None)
    decisions = decisions.withColumn("new_id", new_id.cast("bigint"))
    refused_requests = decisions.filter(~is_accepted())
    store.commit(
        Append(
            DECIDED_TABLE,
            decisions.select("request_id", "request_type", "outcome", "new_id"),
        ),
        Append(
            REFUSED_TABLE,
            conform_to_table(refused_requests, "linked_requests", F.col("outcome")),
        ),
        Append(outcomes_table, decisions.select("request_id", *report_cols)),
        *changes,
    )
    return store[outcomes_table]


def _filter_pending(
    queue: DataFrame, tables: Tables, request_types: Sequence[str]
) -> DataFrame:
    requests = queue.filter(is_type(*request_types)).distinct()
    if DECIDED_TABLE not in tables:
        return requests
    return requests.join(tables[DECIDED_TABLE], "request_id", "left_anti")
