"""Model jobs judged on held-out data against simple baselines."""

import datetime as dt
from pyspark.sql import functions as F

from loomworks.plans import jobs, scenarios as sc
from loomworks.plans.report import priced_facts


def auc(pairs):
    """Area under the ROC curve of (score, label) pairs (ties count one half)."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return 0.5
    neg_sorted = sorted(neg)
    import bisect

    total = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg_sorted, s)
        hi = bisect.bisect_right(neg_sorted, s)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def test_propensity_beats_recent_activity_baseline(spark, sf001):
    wh = sc.first_load(spark, sf001).warehouse
    scores = jobs.purchase_propensity(spark, sf001)
    cutoff = dt.date(2023, 7, 1)
    f = wh.f_order
    label = (
        f.where((F.col("order_created_date") >= "2023-07-01") & (F.col("order_created_date") <= "2023-09-30"))
        .select("customer_id").distinct().withColumn("y", F.lit(1))
    )
    base = (
        f.where((F.col("order_created_date") < "2023-07-01") & (F.col("order_created_date") >= F.date_sub(F.lit(cutoff), 90)))
        .groupBy("customer_id").count()
    )
    joined = scores.join(label, "customer_id", "left").join(base, "customer_id", "left").fillna({"y": 0, "count": 0})
    got = [(r["score"], r["y"]) for r in joined.collect()]
    baseline = [(float(r["count"]), r["y"]) for r in joined.collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in got)
    candidates = f.where(F.col("order_created_date") < "2023-07-01").select("customer_id").distinct().count()
    assert scores.count() == candidates
    assert auc(got) >= auc(baseline) - 0.02


def test_segments_cover_every_customer_once(spark, sf001):
    seg = jobs.customer_segments(spark, sf001)
    customers = sc.first_load(spark, sf001).warehouse.f_order.select("customer_id").distinct().count()
    assert seg.count() == customers == seg.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} == set(range(5))
    spend = {r[0]: r[1] for r in seg.groupBy("segment").agg(F.avg("monetary")).collect()}
    assert [spend[k] for k in sorted(spend)] == sorted(spend.values())


def test_recommendations_are_new_categories(spark, sf001):
    recs = jobs.category_recommendations(spark, sf001)
    wh = sc.first_load(spark, sf001).warehouse
    bought = priced_facts(wh.f_order, wh.d_product).select("customer_id", "product_type").distinct()
    assert recs.join(bought, ["customer_id", "product_type"]).count() == 0
    assert recs.groupBy("customer_id").count().where("count > 3").count() == 0
    assert recs.where("rank < 1 or rank > 3").count() == 0
