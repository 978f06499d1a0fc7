"""Row-level security by branch for a published catalog, enforced at query time.

Two artifacts are added to the published location::

    branch_grants/       Parquet rows of user_name and branch_code
    branch_scope.sql     a script to run after catalog.sql

The script declares the session variable ``report_user`` and shadows every object that has a
``branch_code`` column with a filtered view of the same name. Each statement re-reads the variable
and the grants, so a change to either takes effect on the next query. No data is copied::

    SET VAR report_user = 'north_manager';
    SELECT * FROM sales_line_detail;

Spark has no built-in access control. The application that owns the session must set the user and
must reject statements that set the variable or reference the underlying databases directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.sql_text import file_relation_sql, quoted
from depotline.operators.grouping import create_values_df, stack
from depotline.reports.publishing import (
    get_database_name,
    open_catalog,
    publish,
    run_script,
)
from depotline.session import map_concurrently, create_sibling_session
from depotline.sources.editions import Edition
from depotline.sources.files import read_files
from depotline.sources.folders import Folder
from depotline.sources.scratch import materialize_all
from depotline.sources.sql_access import script

SCOPE_SCRIPT = "branch_scope.sql"
USER_VARIABLE = "report_user"
GRANTS_TABLE = "branch_grants"
GRANTS_SCHEMA = "user_name string, branch_code string"
AUDIT_SCHEMA = (
    "user_name string, object_name string, row_count bigint, branch_codes string"
)


def branch_row_security(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    grants: str | DataFrame,
    users: Sequence[str] = (),
    language: str = "en",
) -> DataFrame:
    """Publish the reporting catalog with row-level security and audit access for ``users``.

    ``grants`` is a DataFrame or Parquet path with ``user_name`` and ``branch_code`` columns.
    Returns the visible row count and branch codes for each user and scoped object.
    """
    if isinstance(grants, str):
        grants = read_files(spark, [grants], GRANTS_SCHEMA, "parquet")
    location = publish(spark, source, target, language)
    secure_catalog(spark, location, grants)
    return audit_access(spark, location, users)


def secure_catalog(spark: SparkSession, location: str, grants: DataFrame) -> None:
    """Add the grants and scope script to a published catalog; both survive republishing."""
    location = Folder(spark, location).path
    reader_session = create_sibling_session(spark)
    object_names = open_catalog(reader_session, location)
    scoped_names = [
        name
        for name in object_names
        if "branch_code" in reader_session.table(name).columns
    ]
    edition = Edition(spark, location)
    edition.draft_table(GRANTS_TABLE, grants.select("user_name", "branch_code"))
    edition.draft_text(SCOPE_SCRIPT, _build_scope_script(spark, location, scoped_names))
    edition.release()


def open_scoped_catalog(
    spark: SparkSession, location: str, user: str | None = None
) -> list[str]:
    """Open a secured catalog as ``user`` and return the names of the scoped objects.

    The filter applies to each object's final output, so ``critical_stock`` shows the user's subset
    of the company-wide list. User names and branch codes must match exactly. Rows with a null
    branch are hidden from everyone, and an unknown or unset user sees no rows. Company-wide views
    without a branch column are not scoped.
    """
    object_names = open_catalog(spark, location)
    run_script(spark, location, SCOPE_SCRIPT)
    set_session_user(spark, user)
    temp_views = {
        row.viewName for row in spark.sql("SHOW VIEWS").collect() if row.isTemporary
    }
    return [name for name in object_names if name in temp_views]


def set_session_user(spark: SparkSession, user: str | None) -> None:
    """Set the user whose grants apply to subsequent queries in this session."""
    spark.sql(f"SET VAR {USER_VARIABLE} = ?", args=[user])


def read_grants(spark: SparkSession, location: str) -> DataFrame:
    return read_files(spark, [f"{location}/{GRANTS_TABLE}"], GRANTS_SCHEMA, "parquet")


def grant_branch_access(
    spark: SparkSession, location: str, user: str, branch_code: str
) -> None:
    """Grant a user access to a branch. The grant also applies to sessions that are already open."""
    new_grant = create_values_df(spark, [user], "user_name").withColumn(
        "branch_code", F.lit(branch_code)
    )
    _replace_grants(location, read_grants(spark, location).union(new_grant))


def revoke_branch_access(
    spark: SparkSession, location: str, user: str, branch_code: str
) -> None:
    """Revoke a user's access to a branch, including any duplicate grants."""
    is_revoked = F.col("user_name").eqNullSafe(user) & F.col("branch_code").eqNullSafe(
        branch_code
    )
    _replace_grants(location, read_grants(spark, location).filter(~is_revoked))


def audit_access(spark: SparkSession, location: str, users: Sequence[str]) -> DataFrame:
    """Count the rows each user can read from each scoped object, using a separate session.

    The per-user queries for an object run as a single job so they can reuse its large shuffles.
    """
    reader_session = create_sibling_session(spark)
    statements = list(
        map(_build_access_audit_sql, open_scoped_catalog(reader_session, location))
    )
    dfs_by_user = []
    for user in dict.fromkeys(users):
        set_session_user(reader_session, user)
        dfs_by_user.append(
            map_concurrently(reader_session, reader_session.sql, statements)
        )
    audit_dfs = materialize_all(*map(stack, zip(*dfs_by_user))) if users else []
    files = [file for df in audit_dfs for file in df.inputFiles()]
    return read_files(spark, files, AUDIT_SCHEMA, "parquet")


def _build_access_audit_sql(name: str) -> str:
    return f"""
        SELECT {USER_VARIABLE} AS user_name, '{name}' AS object_name,
               nvl(sum(row_count), 0) AS row_count,
               array_join(array_sort(collect_list(branch_code)), ',') AS branch_codes
        FROM (SELECT branch_code, count(*) AS row_count FROM {name} GROUP BY branch_code)
    """


def _replace_grants(location: str, grants: DataFrame) -> None:
    edition = Edition(grants.sparkSession, location)
    edition.draft_table(GRANTS_TABLE, grants.distinct())
    edition.release()


def _build_scope_script(
    spark: SparkSession, location: str, object_names: Sequence[str]
) -> str:
    """Build the SQL script that declares the user variable and creates the filtered views.

    The views are temporary because only temporary views can reference a session variable, and
    because they shadow database objects of the same name.
    """
    granted_branches_sql = (
        f"SELECT branch_code FROM {file_relation_sql('parquet', f'{location}/{GRANTS_TABLE}')}\n"
        f"  WHERE user_name = system.session.{USER_VARIABLE}"
    )
    view_statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n"
        f"SELECT * FROM {get_database_name(spark, location)}.{name}\nWHERE branch_code IN ({granted_branches_sql})"
        for name in object_names
    ]
    # Use EXECUTE IMMEDIATE because a variable declared directly would be local to the script.
    declaration = quoted(f"DECLARE OR REPLACE VARIABLE {USER_VARIABLE} STRING")
    comment = (
        f"The reporting objects, limited to the branches granted to {USER_VARIABLE}."
    )
    return script(comment, [f"EXECUTE IMMEDIATE {declaration}", *view_statements])
