"""Offering query results to SQL readers."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def sql_view(query: Query) -> Query:
    """Make each call of ``query`` also register its result as a temporary view of that name."""

    @wraps(query)
    def registering(*args, **kwargs) -> DataFrame:
        result = query(*args, **kwargs)
        result.createOrReplaceTempView(query.__name__)
        return result

    return registering
