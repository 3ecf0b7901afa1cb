"""Marketing and operations reports over the loaded warehouse.

All are aggregations over the order fact joined to the product dimension for price and type
(``priced_facts``); person attributes are joined after aggregating, so a customer holding a large
share of all orders is combined map-side rather than shuffled whole through a join. Per-group
rankings use ``row_number() <= k`` (planned with a group limit) over already aggregated rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomworks.functions import days_between, fee_of, month_label, round_half_up
from loomworks.operators.picks import top_n, top_n_per_group, top_value
from loomworks.plans.report import priced_facts
from loomworks.plans.warehouse import Warehouse

# The exports were taken on this date; recency is measured from it.
EXPORT_DATE = "2024-01-02"
MONEY = "decimal(18,2)"


def _priced(wh: Warehouse) -> DataFrame:
    return priced_facts(wh.f_order, wh.d_product)


def _money(wh: Warehouse, grain: list) -> DataFrame:
    """Sales per ``grain`` without joining every fact to its product.

    Facts are first counted per (grain, product); prices are joined to those counts and summed as
    count times price, so the product join sees one row per product sold in each group.
    """
    keyed = wh.f_order.select(*grain, "product_id")
    counts = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    prices = wh.d_product.select("product_id", "product_price")
    names = [c for c in counts.columns if c not in ("product_id", "_n")]
    return (
        counts.join(prices, "product_id")
        .groupBy(*names)
        .agg(F.sum(F.col("_n") * F.col("product_price")).cast("decimal(25,2)").alias("_money"))
    )


def _facts(wh: Warehouse) -> DataFrame:
    """Facts with their report period."""
    return wh.f_order.withColumn("report_period", month_label("order_created_date"))


def _people(wh: Warehouse) -> DataFrame:
    return wh.d_customer.select("customer_id", "customer_name", "customer_email")


def _makers(wh: Warehouse) -> DataFrame:
    return wh.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email")


def fact_order_enriched(wh: Warehouse) -> DataFrame:
    """Each fact star-joined with its product, craftsman and customer."""
    p = wh.d_product.select("product_id", "product_name", "product_type", "product_price")
    return (
        wh.f_order.join(p, "product_id")
        .join(_makers(wh), "craftsman_id")
        .join(_people(wh), "customer_id")
        .select(
            "order_id",
            "order_created_date",
            "order_completion_date",
            "order_status",
            "product_name",
            "product_type",
            "product_price",
            "craftsman_name",
            "craftsman_email",
            "customer_name",
            "customer_email",
            days_between("order_completion_date", "order_created_date").alias("days_to_complete"),
            month_label("order_created_date").alias("report_period"),
        )
    )


def customer_lifetime_totals(wh: Warehouse) -> DataFrame:
    totals = _facts(wh).groupBy("customer_id").agg(
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("report_period").alias("months_active"),
        F.count_if(F.col("order_status") == "done").alias("done_orders"),
    )
    return totals.join(_money(wh, ["customer_id"]), "customer_id").join(_people(wh), "customer_id").select(
        "customer_id",
        "customer_name",
        "customer_email",
        "first_order_date",
        "last_order_date",
        "orders",
        F.col("_money").cast(MONEY).alias("money"),
        fee_of("_money").alias("platform_money"),
        "months_active",
        "done_orders",
    )


def craftsman_monthly_report(wh: Warehouse) -> DataFrame:
    facts = _facts(wh).withColumn("days", days_between("order_completion_date", "order_created_date"))
    counts = facts.groupBy("craftsman_id", "report_period").agg(
        F.count(F.lit(1)).alias("count_order"),
        F.count_distinct("customer_id").alias("count_customers"),
        F.round(F.median("days"), 1).cast("decimal(10,1)").alias("median_time_order_completed"),
        F.count_if(F.col("order_status") == "done").alias("count_order_done"),
    )
    period = month_label("order_created_date").alias("report_period")
    money = _money(wh, ["craftsman_id", period])
    per_product = wh.f_order.groupBy("craftsman_id", "product_id").agg(F.count(F.lit(1)).alias("n")).join(
        wh.d_product.select("product_id", "product_type"), "product_id"
    )
    favourite = top_value(per_product, ["craftsman_id"], "product_type", "top_product_category", weight="n")
    return (
        counts.join(money, ["craftsman_id", "report_period"])
        .join(favourite, "craftsman_id")
        .join(_makers(wh), "craftsman_id")
        .select(
            "craftsman_id",
            "craftsman_name",
            "craftsman_email",
            "report_period",
            F.col("_money").cast("decimal(15,2)").alias("craftsman_money"),
            fee_of("_money").alias("platform_money"),
            "count_order",
            "count_customers",
            round_half_up(F.col("_money") / F.col("count_order"), 2).cast("decimal(10,2)").alias("avg_price_order"),
            "median_time_order_completed",
            "count_order_done",
            "top_product_category",
        )
    )


def category_monthly_sales(wh: Warehouse) -> DataFrame:
    money = F.sum("product_price")
    count = F.count(F.lit(1))
    return _priced(wh).groupBy("product_type", "report_period").agg(
        count.alias("orders"),
        money.cast(MONEY).alias("money"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("craftsman_id").alias("craftsmen"),
        round_half_up(money / count, 2).cast("decimal(10,2)").alias("avg_price"),
    )


def platform_revenue_monthly(wh: Warehouse) -> DataFrame:
    """Fee income per month: exact 10% of sales, and the sum of per-customer rounded fees."""
    period = month_label("order_created_date").alias("report_period")
    per_customer = _money(wh, ["customer_id", period]).join(
        _facts(wh).groupBy("customer_id", "report_period").agg(F.count(F.lit(1)).alias("n")),
        ["customer_id", "report_period"],
    )
    return per_customer.groupBy("report_period").agg(
        F.sum("n").cast("long").alias("orders"),
        F.sum("_money").cast(MONEY).alias("gross"),
        (F.sum("_money") * F.lit(Decimal("0.1"))).cast("decimal(19,3)").alias("fee_exact"),
        F.sum(fee_of("_money")).cast("long").alias("fee_reported"),
    )


def order_status_funnel(wh: Warehouse) -> DataFrame:
    status = F.col("order_status")
    known = ["created", "in progress", "delivery", "done"]
    out = wh.f_order.withColumn("report_period", month_label("order_created_date")).groupBy(
        "report_period"
    ).agg(
        F.count_if(status == "created").alias("created"),
        F.count_if(status == "in progress").alias("in_progress"),
        F.count_if(status == "delivery").alias("delivery"),
        F.count_if(status == "done").alias("done"),
        F.count_if(status.isNotNull() & ~status.isin(known)).alias("other"),
        F.count_if(status.isNull()).alias("missing"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("done_share", F.col("done").cast("double") / F.col("total"))


def _first_periods(priced: DataFrame) -> DataFrame:
    return priced.groupBy("customer_id").agg(F.min("report_period").alias("first_period"))


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Cohorts by first month; needs no product data, so it reads the fact alone."""
    active = wh.f_order.select(
        "customer_id", month_label("order_created_date").alias("report_period")
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))

    def month_index(col):
        d = F.to_date(F.concat(col, F.lit("-01")))
        return F.year(d) * 12 + F.month(d)

    offsets = active.join(first, "customer_id").withColumn(
        "month_offset", (month_index(F.col("report_period")) - month_index(F.col("cohort"))).cast("int")
    )
    return (
        offsets.groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select("cohort", "month_offset", "cohort_size", "active")
    )


def customer_rfm(wh: Warehouse, as_of: str = EXPORT_DATE) -> DataFrame:
    rfm = _facts(wh).groupBy("customer_id").agg(
        F.max("order_created_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("report_period").alias("distinct_months"),
    )
    return rfm.join(_money(wh, ["customer_id"]), "customer_id").join(_people(wh), "customer_id").select(
        "customer_id",
        "customer_name",
        "customer_email",
        F.datediff(F.lit(as_of).cast("date"), "_last").alias("recency_days"),
        "frequency",
        F.col("_money").cast(MONEY).alias("monetary"),
        "distinct_months",
    )


def category_affinity(wh: Warehouse) -> DataFrame:
    counts = _priced(wh).groupBy("customer_id", "product_type").agg(F.count(F.lit(1)).alias("orders"))
    per_customer = Window.partitionBy("customer_id")
    ranked = counts.withColumn(
        "share", F.col("orders").cast("double") / F.sum("orders").over(per_customer)
    ).withColumn(
        "rank",
        F.row_number().over(
            per_customer.orderBy(F.col("orders").desc(), F.col("product_type").asc_nulls_last())
        ),
    )
    return ranked.join(_people(wh), "customer_id").select(
        "customer_id", "customer_name", "customer_email", "product_type", "orders", "share", "rank"
    )


def top_customers_by_month(wh: Warehouse, n: int = 10) -> DataFrame:
    period = month_label("order_created_date").alias("report_period")
    money = _money(wh, [period, "customer_id"]).select(
        "report_period", "customer_id", F.col("_money").cast("decimal(15,2)").alias("money")
    )
    named = money.join(_people(wh), "customer_id")
    top = top_n_per_group(
        named,
        ["report_period"],
        [F.col("money").desc(), F.col("customer_name").asc(), F.col("customer_email").asc()],
        n,
    )
    return top.select("report_period", "rank", "customer_id", "customer_name", "customer_email", "money")


def top_craftsmen_by_revenue(wh: Warehouse, n: int = 20) -> DataFrame:
    totals = _priced(wh).groupBy("craftsman_id").agg(
        F.sum("product_price").cast(MONEY).alias("money"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    named = totals.join(_makers(wh), "craftsman_id")
    top = top_n(
        named, [F.col("money").desc(), F.col("craftsman_name").asc(), F.col("craftsman_email").asc()], n
    )
    return top.select("rank", "craftsman_id", "craftsman_name", "craftsman_email", "money", "orders", "customers")


def craftsman_completion_times(wh: Warehouse) -> DataFrame:
    days = days_between("order_completion_date", "order_created_date")
    done = wh.f_order.select("craftsman_id", days.alias("days")).where(F.col("days").isNotNull())
    stats = done.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("completed"),
        F.percentile("days", [0.5, 0.9]).alias("_p"),
        F.avg("days").alias("mean_days"),
    )
    return stats.join(_makers(wh), "craftsman_id").select(
        "craftsman_id",
        "craftsman_name",
        "craftsman_email",
        "completed",
        F.col("_p")[0].alias("median_days"),
        F.col("_p")[1].alias("p90_days"),
        "mean_days",
    )


def category_pairs_copurchase(wh: Warehouse) -> DataFrame:
    """Category pairs bought by one customer in one month.

    Pairs are formed within each customer-month's *set* of categories, so a busy customer adds at
    most one pair per two categories, never one per two orders.
    """
    bought = _facts(wh).select("customer_id", "report_period", "product_id").distinct()
    sets = (
        bought.join(wh.d_product.select("product_id", "product_type"), "product_id")
        .where(F.col("product_type").isNotNull())
        .select("customer_id", "report_period", "product_type")
        .distinct()
    )
    a = sets.withColumnRenamed("product_type", "type_a")
    b = sets.withColumnRenamed("product_type", "type_b")
    pairs = a.join(b, ["customer_id", "report_period"]).where(F.col("type_a") < F.col("type_b"))
    return pairs.groupBy("type_a", "type_b").agg(
        F.count(F.lit(1)).alias("customer_months"),
        F.count_distinct("customer_id").alias("customers"),
    )


def repeat_purchase_intervals(wh: Warehouse) -> DataFrame:
    """Gaps between a customer's distinct order days (at most one row per calendar day)."""
    days = wh.f_order.select("customer_id", "order_created_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_created_date")
    gaps = days.withColumn(
        "gap", F.datediff("order_created_date", F.lag("order_created_date").over(w))
    )
    stats = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )
    return stats.where(F.col("order_days") >= 2).join(_people(wh), "customer_id").select(
        "customer_id", "customer_name", "customer_email", "order_days", "median_gap", "max_gap"
    )


def customer_first_orders(wh: Warehouse) -> DataFrame:
    first = wh.f_order.groupBy("customer_id").agg(
        F.min(F.struct("order_created_date", "order_id", "product_id", "craftsman_id")).alias("_f")
    )
    p = wh.d_product.select("product_id", "product_name", "product_type")
    return (
        first.select(
            "customer_id",
            F.col("_f.order_id").alias("first_order_id"),
            F.col("_f.order_created_date").alias("first_order_date"),
            F.col("_f.product_id").alias("product_id"),
            F.col("_f.craftsman_id").alias("craftsman_id"),
        )
        .join(p, "product_id")
        .join(_people(wh), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "customer_email",
            "first_order_id",
            "first_order_date",
            "product_name",
            "product_type",
            "craftsman_id",
        )
    )


def monthly_new_vs_returning(wh: Warehouse) -> DataFrame:
    period = month_label("order_created_date").alias("report_period")
    monthly = _money(wh, ["customer_id", period]).withColumnRenamed("_money", "money")
    first = monthly.groupBy("customer_id").agg(F.min("report_period").alias("first_period"))
    tagged = monthly.join(first, "customer_id").withColumn(
        "is_new", F.col("report_period") == F.col("first_period")
    )
    return tagged.groupBy("report_period").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("money"))), F.lit(0)).cast(MONEY).alias("new_money"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("money"))), F.lit(0)).cast(MONEY).alias(
            "returning_money"
        ),
    )


def craftsman_customer_concentration(wh: Warehouse) -> DataFrame:
    """Share of the top customer and the Herfindahl index of each craftsman's orders.

    Both come from one aggregation over (craftsman, customer) counts: max(c)/sum(c) and
    sum(c^2)/sum(c)^2, so no window has to hold a craftsman's whole customer list.
    """
    counts = wh.f_order.groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("c").alias("total"),
        F.max("c").alias("top"),
        F.sum(F.col("c") * F.col("c")).alias("sq"),
    )
    return stats.join(_makers(wh), "craftsman_id").select(
        "craftsman_id",
        "craftsman_name",
        "craftsman_email",
        "customers",
        (F.col("top") / F.col("total")).cast("double").alias("top_share"),
        (F.col("sq").cast("double") / (F.col("total").cast("double") ** 2)).alias("hhi"),
    )


def top_products_by_category(wh: Warehouse, n: int = 5) -> DataFrame:
    per_product = wh.f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    counts = per_product.join(
        wh.d_product.select("product_id", "product_type", "product_price"), "product_id"
    ).select(
        "product_type",
        "product_id",
        "orders",
        (F.col("orders") * F.col("product_price")).cast(MONEY).alias("money"),
    )
    top = top_n_per_group(
        counts, ["product_type"], [F.col("orders").desc(), F.col("product_id").asc()], n
    )
    names = wh.d_product.select("product_id", "product_name")
    return top.join(names, "product_id").select(
        "product_type", "rank", "product_id", "product_name", "orders", "money"
    )


def daily_orders(wh: Warehouse) -> DataFrame:
    counts = wh.f_order.groupBy(F.col("order_created_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count("order_completion_date").alias("completed"),
    )
    money = _money(wh, [F.col("order_created_date").alias("order_date")])
    return counts.join(money, "order_date").select(
        "order_date", "orders", F.col("_money").cast(MONEY).alias("money"), "customers", "completed"
    )


def report_reconciliation(wh: Warehouse, report: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per month: facts and money against the report plus its quarantine."""
    facts = _priced(wh).groupBy("report_period").agg(
        F.count(F.lit(1)).alias("fact_orders"),
        F.sum("product_price").cast(MONEY).alias("fact_money"),
        F.count_if(F.col("order_status").isNull()).alias("null_status"),
    )
    cols = ["report_period", "count_order", "customer_money", "count_order_done", "count_order_not_done"]
    rows = report.select(*cols).unionByName(quarantine.select(*cols))
    reported = rows.groupBy("report_period").agg(
        F.sum("count_order").cast("long").alias("reported_orders"),
        F.sum("customer_money").cast(MONEY).alias("reported_money"),
        F.sum(F.col("count_order_done") + F.col("count_order_not_done")).cast("long").alias("status_total"),
    )
    return facts.join(reported, "report_period", "left").select(
        "report_period",
        "fact_orders",
        "fact_money",
        F.coalesce("reported_orders", F.lit(0)).cast("long").alias("reported_orders"),
        F.coalesce("reported_money", F.lit(0)).cast(MONEY).alias("reported_money"),
        F.coalesce("status_total", F.lit(0)).cast("long").alias("status_total"),
        "null_status",
    )


# ------------------------------------------------------------------------ approximate reports


def approx_distinct_customers_monthly(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """Distinct buyers per month from mergeable HLL sketches (about 1% standard error)."""
    f = wh.f_order.withColumn("report_period", month_label("order_created_date"))
    return f.groupBy("report_period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_est"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_completion_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Completion-day quantiles per month from a bounded-memory quantile summary."""
    f = wh.f_order.select(
        month_label("order_created_date").alias("report_period"),
        days_between("order_completion_date", "order_created_date").alias("days"),
    ).where(F.col("days").isNotNull())
    q = f.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "report_period",
        "n",
        F.col("_q")[0].cast("int").alias("q50"),
        F.col("_q")[1].cast("int").alias("q90"),
        F.col("_q")[2].cast("int").alias("q99"),
    )


def approx_top_products(wh: Warehouse, n: int = 20) -> DataFrame:
    """The most ordered products, by a frequent-items sketch of bounded size.

    With 16,384 products tracked, an estimate is off by 0.02 % of all orders at most, however large
    the catalogue grows.
    """
    sketch = F.expr(f"approx_top_k(product_id, {4 * n}, 16384)")
    counts = wh.f_order.agg(F.explode(sketch).alias("p")).select(
        F.col("p.item").alias("product_id"), F.col("p.count").alias("est_orders")
    )
    top = top_n(counts, [F.col("est_orders").desc(), F.col("product_id").asc()], n)
    names = wh.d_product.select("product_id", "product_name")
    return top.join(names, "product_id").select("rank", "product_id", "product_name", "est_orders")


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Bernoulli sample keyed on ``key``: each row is kept with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so it is the same whatever the
    partitioning or the executor that evaluates it (``DataFrame.sample`` depends on both).
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def sample_orders_by_month(wh: Warehouse, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return sample_rows(fact_order_enriched(wh), fraction, seed, "order_id")
