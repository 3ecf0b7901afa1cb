"""Customer identity across source layouts, and graph-based product importance.

Each layout gives a customer its own id. A person is a connected component of source customers
(``layout``, ``customer_id``) linked by a shared normalised email, or by a shared normalised name
together with an equal birthday, applied transitively.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.functions.text import normal_form
from loomworks.operators.graph import connected_components, star_edges, undirected_pagerank
from loomworks.operators.keys import assign_surrogate_keys
from loomworks.plans.report import STATUS_COLUMNS, metric_columns, priced_facts
from loomworks.plans.warehouse import Warehouse
from loomworks.sources.tables import SourceTables
from loomworks.operators.lineage import checkpointed

PERSON_COLUMNS = ["customer_id", "customer_name", "customer_birthday", "customer_email"]


def customer_nodes(src: SourceTables) -> DataFrame:
    """Every attribute version of every source customer: (layout, customer_id, name, birthday, email)."""
    parts = [
        src.wide_orders.select(F.lit("wide").alias("layout"), *PERSON_COLUMNS),
        src.catalogue_orders.select(F.lit("catalogue").alias("layout"), *PERSON_COLUMNS),
        src.norm_customers.select(F.lit("normalised").alias("layout"), *PERSON_COLUMNS),
        src.ext_customers.select(F.lit("external").alias("layout"), *PERSON_COLUMNS),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("customer_id").isNotNull()).distinct()


def resolve_identities(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """(one row per node with person_key and component_size, the node attribute versions)."""
    versions = customer_nodes(src)
    numbered = assign_surrogate_keys(
        versions.select("layout", "customer_id").distinct(), "node", ["layout", "customer_id"]
    )
    keyed = checkpointed(versions.join(numbered, ["layout", "customer_id"]).select(
        "node",
        "layout",
        "customer_id",
        "customer_name",
        "customer_email",
        normal_form("customer_email").alias("n_email"),
        normal_form("customer_name").alias("n_name"),
        "customer_birthday",
    ))
    edges = star_edges(keyed, ["n_email"]).unionByName(
        star_edges(keyed, ["n_name", "customer_birthday"])
    )
    labels = connected_components(numbered.select("node"), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    names = numbered.select(
        F.col("node").alias("component"),
        F.concat(F.col("layout"), F.lit(":"), F.col("customer_id").cast("string")).alias("person_key"),
    )
    persons = (
        numbered.join(labels, "node")
        .join(sizes, "component")
        .join(names, "component")
        .select("layout", "customer_id", "person_key", "component_size")
    )
    return persons, keyed


def person_customer_report(src: SourceTables, wh: Warehouse) -> DataFrame:
    """Monthly report per resolved person: every warehouse customer sharing the person's records."""
    persons, keyed = resolve_identities(src)
    by_key = keyed.select("layout", "customer_id", "customer_name", "customer_email").join(
        persons.select("layout", "customer_id", "person_key"), ["layout", "customer_id"]
    )
    customer_person = (
        wh.d_customer.select("customer_id", "customer_name", "customer_email")
        .join(by_key.drop("layout", "customer_id").distinct(), ["customer_name", "customer_email"])
        .groupBy("customer_id")
        .agg(F.min("person_key").alias("person_key"))
    )
    priced = priced_facts(wh.f_order, wh.d_product).join(customer_person, "customer_id")
    metrics = priced.groupBy("person_key", "report_period").agg(
        F.count_distinct("customer_id").alias("customers"), *metric_columns()
    )
    return metrics.select(
        "person_key",
        "report_period",
        "customers",
        F.col("customer_money").cast("decimal(15,2)").alias("customer_money"),
        "platform_money",
        "count_order",
        F.col("avg_price_order").cast("decimal(10,2)").alias("avg_price_order"),
        F.round("median_days", 1).cast("decimal(10,1)").alias("median_time_order_completed"),
        *STATUS_COLUMNS,
        "count_order_not_done",
    )


def product_popularity_rank(wh: Warehouse, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of products in the customer-product purchase graph (weights = facts)."""
    # Customers and products share one id space: customers even, products odd.
    weights = wh.f_order.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("weight"))
    edges = weights.select(
        (F.col("customer_id") * 2).alias("src"), (F.col("product_id") * 2 + 1).alias("dst"), "weight"
    )
    nodes = wh.d_customer.select((F.col("customer_id") * 2).alias("node")).unionByName(
        wh.d_product.select((F.col("product_id") * 2 + 1).alias("node"))
    )
    ranks = undirected_pagerank(nodes, edges, damping=damping, tol=tol)
    orders = wh.f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    products = ranks.where(F.col("node") % 2 == 1).select(
        ((F.col("node") - 1) / 2).cast("long").alias("product_id"), F.col("rank").alias("score")
    )
    return (
        products.join(wh.d_product.select("product_id", "product_name", "product_type"), "product_id")
        .join(orders, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "product_type",
            "score",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        )
    )
