"""Dimension tables, with columns aliased to match the join keys of the fact tables.

None has a broadcast hint. Spark broadcasts a dimension when its measured size is below the
session's threshold, and otherwise uses a shuffle join and splits skewed keys on the fact side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.sources.tables import Tables


def get_lookups(tables: Tables, kind: str, **columns: str) -> DataFrame:
    """Return the lookup rows of one kind; ``columns`` maps output names to source columns."""
    lookups = tables["lookups"].filter(F.col("kind") == kind)
    return lookups.select(
        *(F.col(source_col).alias(name) for name, source_col in columns.items())
    )


def get_branches(tables: Tables) -> DataFrame:
    return get_lookups(
        tables, "BRANCH", branch_id="lookup_id", branch_code="code", branch_name="name"
    )


def warehouses(tables: Tables, **extra_columns: str) -> DataFrame:
    columns = {
        "warehouse_id": "lookup_id",
        "warehouse_code": "code",
        "warehouse_name": "name",
    }
    return get_lookups(tables, "WAREHOUSE", **columns, **extra_columns)


def get_warehouse_codes(tables: Tables, role: str) -> DataFrame:
    """Return warehouses aliased as ``<role>_warehouse_id`` and ``<role>_warehouse_code``."""
    columns = {f"{role}_warehouse_id": "lookup_id", f"{role}_warehouse_code": "code"}
    return get_lookups(tables, "WAREHOUSE", **columns)


def get_branch_warehouses(tables: Tables) -> DataFrame:
    """Return warehouses joined to their branch, excluding those without a matching branch."""
    return warehouses(tables, branch_id="parent_id").join(
        get_branches(tables), "branch_id"
    )


def get_categories(tables: Tables, **extra_columns: str) -> DataFrame:
    return get_lookups(
        tables,
        "CATEGORY",
        category_id="lookup_id",
        category_name="name",
        **extra_columns,
    )


def get_units(tables: Tables) -> DataFrame:
    return get_lookups(tables, "UNIT", unit_id="lookup_id", unit_code="code")


def get_district_hierarchy(tables: Tables) -> DataFrame:
    """Return every district with its town and city; a missing level and those above it are null."""
    districts = get_lookups(
        tables,
        "DISTRICT",
        district_id="lookup_id",
        district_code="code",
        district="name",
        town_id="parent_id",
    )
    towns = get_lookups(
        tables, "TOWN", town_id="lookup_id", town="name", city_id="parent_id"
    )
    cities = get_lookups(tables, "CITY", city_id="lookup_id", city="name")
    return districts.join(towns, "town_id", "left").join(cities, "city_id", "left")


def get_product_names(tables: Tables) -> DataFrame:
    return tables["products"].select("product_id", "sku", "product_name")


def get_products_with_category(tables: Tables) -> DataFrame:
    """Return products with their category name, excluding those without a matching category."""
    return (
        tables["products"]
        .join(get_categories(tables), "category_id")
        .select(
            "product_id",
            "sku",
            "product_name",
            "product_type",
            "category_name",
            "unit_id",
            "min_stock_level",
        )
    )


def get_partner_names(tables: Tables, role: str | None = None) -> DataFrame:
    """Return partners, aliased as ``<role>_partner_id`` and ``<role>_name`` if ``role`` is set."""
    partners = tables["partners"].select("partner_id", "partner_name")
    return partners.toDF(f"{role}_partner_id", f"{role}_name") if role else partners


def get_partners_with_home_branch(tables: Tables) -> DataFrame:
    partners = tables["partners"].join(get_branches(tables), "branch_id", "left")
    return partners.select("partner_id", "partner_name", "branch_code")
