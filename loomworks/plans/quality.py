"""Data-quality audits of the source exports and the loaded warehouse.

They explain what the load silently resolves: orders dropped by source joins, keys reached with
contradictory attributes, products repriced into new keys, people split by spelling, statuses the
report does not count, and completion dates that contradict the order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.functions.text import normal_form
from loomworks.plans.warehouse import Warehouse, resolve_keys
from loomworks.schemas import (
    CRAFTSMEN,
    CUSTOMERS,
    FACT_KEY,
    FACT_UPDATE,
    KNOWN_STATUSES,
    PRODUCTS,
    SOURCE_TABLES,
)
from loomworks.sources.layouts import LAYOUTS, layout_records
from loomworks.sources.tables import SourceTables

# The last day the exports cover; later completion dates cannot have been observed.
EXPORT_DATE = "2024-01-02"


def _present(df: DataFrame, id_col: str, flag: str) -> DataFrame:
    return df.select(id_col).where(F.col(id_col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def missing_partners(src: SourceTables) -> DataFrame:
    """One row per order row and side table it references without finding a row there."""
    co = src.catalogue_orders.join(
        src.catalogue.select("product_id", "craftsman_id").distinct().withColumn("_c", F.lit(True)),
        ["product_id", "craftsman_id"],
        "left",
    )
    no = src.norm_orders.join(_present(src.norm_craftsmen, "craftsman_id", "_k"), "craftsman_id", "left")
    no = no.join(_present(src.norm_customers, "customer_id", "_u"), "customer_id", "left")
    eo = src.ext_orders.join(_present(src.ext_customers, "customer_id", "_u"), "customer_id", "left")

    def rows(df, table, flag, partner):
        return df.where(F.col(flag).isNull()).select(
            F.lit(table).alias("source_table"), "order_id", F.lit(partner).alias("missing_partner")
        )

    return reduce(
        DataFrame.unionByName,
        [
            rows(co, "catalogue_orders", "_c", "catalogue"),
            rows(no, "norm_orders", "_k", "craftsman"),
            rows(no, "norm_orders", "_u", "customer"),
            rows(eo, "ext_orders", "_u", "customer"),
        ],
    )


def source_profile(src: SourceTables) -> DataFrame:
    """Rows, distinct rows and order rows without a side-table partner, per source table."""
    orphans = (
        missing_partners(src)
        .select("source_table", "order_id")
        .distinct()
        .groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("unmatched_rows"))
    )
    parts = []
    for name in SOURCE_TABLES:
        df = src.table(name)
        parts.append(df.select(F.lit(name).alias("table_name"), F.lit(1).alias("_all"), F.lit(0).alias("_distinct")))
        parts.append(
            df.distinct().select(
                F.lit(name).alias("table_name"), F.lit(0).alias("_all"), F.lit(1).alias("_distinct")
            )
        )
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("_all").cast("long").alias("row_count"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
    )
    return counts.join(orphans.withColumnRenamed("source_table", "table_name"), "table_name", "left").select(
        "table_name",
        "row_count",
        "distinct_rows",
        F.coalesce("unmatched_rows", F.lit(0)).cast("long").alias("unmatched_rows"),
    )


def source_conflicts(records: DataFrame) -> DataFrame:
    """Natural keys reached with more than one attribute tuple (NULLs count as values)."""

    def conflicts(dim, name_col, email_col, desc_col, price_col):
        keyed = records.where(_all_present(dim.key)).select(*dim.key, *dim.update).distinct()
        per_key = keyed.groupBy(*dim.key).agg(F.count(F.lit(1)).alias("variants"))
        return per_key.where(F.col("variants") > 1).select(
            F.lit(dim.kind).alias("dimension"),
            F.col(name_col).alias("name"),
            (F.col(email_col) if email_col else F.lit(None).cast("string")).alias("email"),
            (F.col(desc_col) if desc_col else F.lit(None).cast("string")).alias("description"),
            (F.col(price_col) if price_col else F.lit(None).cast("decimal(15,2)")).alias("price"),
            "variants",
        )

    return reduce(
        DataFrame.unionByName,
        [
            conflicts(CRAFTSMEN, "craftsman_name", "craftsman_email", None, None),
            conflicts(CUSTOMERS, "customer_name", "customer_email", None, None),
            conflicts(PRODUCTS, "product_name", None, "product_description", "product_price"),
        ],
    )


def _all_present(cols):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def repriced_products(records: DataFrame) -> DataFrame:
    """Products (name, description) sold at more than one non-NULL price."""
    keyed = records.where(_all_present(["product_name", "product_description"]))
    return (
        keyed.groupBy("product_name", "product_description")
        .agg(F.array_sort(F.collect_set("product_price")).alias("prices"))
        .withColumn("n_prices", F.size("prices").cast("long"))
        .where(F.col("n_prices") > 1)
    )


def layout_keys(src: SourceTables, key: list[str]) -> DataFrame:
    """Distinct values of ``key`` in each layout, with the layout's name."""
    return reduce(
        DataFrame.unionByName,
        [layout_records(src, lay).select(*key).distinct().withColumn("layout", F.lit(lay)) for lay in LAYOUTS],
    )


def cross_source_customers(src: SourceTables, records: DataFrame) -> DataFrame:
    """Customer keys (exact name and email) seen in at least two layouts."""
    key = ["customer_name", "customer_email"]
    tagged = layout_keys(src, key).where(_all_present(key))
    layouts = tagged.groupBy(*key).agg(F.array_sort(F.collect_set("layout")).alias("layouts"))
    counts = records.where(_all_present(key)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("records")
    )
    return layouts.where(F.size("layouts") >= 2).join(counts, key).select(
        *key, "layouts", "records"
    )


def near_duplicate_customers(records: DataFrame) -> DataFrame:
    """Customer keys that collapse to one under case, spacing and Unicode normalisation."""
    pairs = records.select("customer_name", "customer_email").where(
        _all_present(["customer_name", "customer_email"])
    ).distinct()
    normed = pairs.select(
        "customer_name",
        normal_form("customer_name").alias("norm_name"),
        normal_form("customer_email").alias("norm_email"),
    )
    return (
        normed.groupBy("norm_name", "norm_email")
        .agg(
            F.array_sort(F.collect_set("customer_name")).alias("names"),
            F.count(F.lit(1)).alias("n_keys"),
        )
        .where(F.col("n_keys") >= 2)
    )


def status_profile(records: DataFrame) -> DataFrame:
    """Status values as they arrive, with counts, flagging those the report does not count."""
    return records.groupBy("order_status").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "known", F.coalesce(F.col("order_status").isin(KNOWN_STATUSES), F.lit(False))
    )


def completion_anomalies(facts: DataFrame, export_date: str = EXPORT_DATE) -> DataFrame:
    """One row per fact and contradiction between its dates and its status."""
    created, completed, status = (
        F.col("order_created_date"),
        F.col("order_completion_date"),
        F.col("order_status"),
    )
    done = F.coalesce(status == F.lit("done"), F.lit(False))
    checks = [
        ("negative_duration", completed < created),
        ("after_export", completed > F.lit(export_date).cast("date")),
        ("done_without_date", done & completed.isNull()),
        ("date_without_done", completed.isNotNull() & ~done),
    ]
    flags = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return facts.select(
        "order_id",
        F.explode(flags).alias("anomaly"),
        "order_created_date",
        "order_completion_date",
        "order_status",
        F.datediff(completed, created).alias("days"),
    )


def fact_key_conflicts(records: DataFrame, wh: Warehouse) -> DataFrame:
    """Fact keys reached by records with more than one (completion date, status) pair."""
    keyed = resolve_keys(records, wh)
    return (
        keyed.groupBy(*FACT_KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct(*FACT_UPDATE)).alias("variants"),
            F.array_sort(F.collect_set("order_status")).alias("statuses"),
        )
        .where(F.col("variants") > 1)
    )


def key_text(*cols) -> F.Column:
    """Key columns rendered as text joined by '|': dates ISO, NULL as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def strict_conflicts(records: DataFrame, wh: Warehouse) -> DataFrame:
    """Every key a strict load refuses: (kind, key_text, variants)."""
    dims = source_conflicts(records)
    dim_rows = reduce(
        DataFrame.unionByName,
        [
            dims.where(F.col("dimension") == "craftsman").select(
                F.lit("craftsman").alias("kind"), key_text("name", "email").alias("key_text"), "variants"
            ),
            dims.where(F.col("dimension") == "customer").select(
                F.lit("customer").alias("kind"), key_text("name", "email").alias("key_text"), "variants"
            ),
            dims.where(F.col("dimension") == "product").select(
                F.lit("product").alias("kind"),
                key_text("name", "description", "price").alias("key_text"),
                "variants",
            ),
        ],
    )
    facts = fact_key_conflicts(records, wh).select(
        F.lit("fact").alias("kind"), key_text(*FACT_KEY).alias("key_text"), "variants"
    )
    return dim_rows.unionByName(facts)


def dimension_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Attributes overwritten in place between two warehouse versions, as text (dates ISO)."""
    specs = [
        ("craftsman", "d_craftsman", "craftsman_id", {"address": "craftsman_address", "birthday": "craftsman_birthday"}),
        ("customer", "d_customer", "customer_id", {"address": "customer_address", "birthday": "customer_birthday"}),
        ("product", "d_product", "product_id", {"type": "product_type"}),
    ]
    parts = []
    for kind, table, id_col, attrs in specs:
        old = before.table(table).select(id_col, *[F.col(c).alias(f"old_{c}") for c in attrs.values()])
        new = after.table(table).select(id_col, *[F.col(c).alias(f"new_{c}") for c in attrs.values()])
        j = old.join(new, id_col)
        for attr, c in attrs.items():
            parts.append(
                j.where(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))).select(
                    F.lit(kind).alias("dimension"),
                    F.col(id_col).alias("id"),
                    F.lit(attr).alias("attribute"),
                    F.col(f"old_{c}").cast("string").alias("old_value"),
                    F.col(f"new_{c}").cast("string").alias("new_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def table_changes(before: DataFrame, after: DataFrame, run_ts, stamp: str = "load_dttm") -> DataFrame:
    """One-row summary: rows after, rows stamped ``run_ts``, rows differing from ``before``."""
    from loomworks.functions import stamp_load_time

    values = [c for c in after.columns if c != stamp]
    changed = after.select(*values).exceptAll(before.select(*values)).select(
        F.lit(0).alias("_all"), F.lit(0).alias("_stamped"), F.lit(1).alias("_changed")
    )
    rows = after.select(
        F.lit(1).alias("_all"),
        F.when(F.col(stamp) == stamp_load_time(run_ts), 1).otherwise(0).alias("_stamped"),
        F.lit(0).alias("_changed"),
    )
    return rows.unionByName(changed).agg(
        F.coalesce(F.sum("_all"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_stamped"), F.lit(0)).cast("long").alias("restamped"),
        F.coalesce(F.sum("_changed"), F.lit(0)).cast("long").alias("changed"),
    )
