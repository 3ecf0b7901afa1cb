import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loomworks.operators.constraints import check_constraints
from loomworks.operators.keys import assign_surrogate_keys
from loomworks.operators.picks import pick_greatest, top_value
from loomworks.operators.upsert import RepeatedKeys, update_from, upsert
from loomworks.plans.analytics import sample_rows
from loomworks.plans.warehouse import Warehouse, fact_rows
from loomworks.schemas import RECORD, RECORD_COLUMNS, SOURCE_SCHEMAS
from loomworks.sources.layouts import LAYOUTS, conformed_records, layout_records, union_sources
from loomworks.sources.tables import SourceTables

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)


def test_surrogate_keys_equal_a_global_rank_for_any_partitioning(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5003).cast("string").alias("name"), (F.col("id") % 3).alias("k")
    ).distinct()
    expected = {
        (r["name"], r["k"]): r["rn"]
        for r in rows.withColumn("rn", F.row_number().over(Window.orderBy("name", "k"))).collect()
    }
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 3, 17):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = assign_surrogate_keys(rows.repartition(5), "id", ["name", "k"], start_after=10)
            assert {(r["name"], r["k"]): r["id"] - 10 for r in got.collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_merges_refuse_a_source_that_matches_a_row_twice(spark):
    source = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "key string, val string")
    with pytest.raises(RepeatedKeys, match="'a'"):
        upsert(_target(spark), source, ["key"], ["val"], id_col="id", run_ts=T1)
    with pytest.raises(RepeatedKeys):
        update_from(_target(spark), source, ["key"], ["val"])


def test_surrogate_keys_after_a_start(spark):
    rows = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"))
    got = assign_surrogate_keys(rows.repartition(4), "id", ["k"], start_after=5)
    assert [r["id"] for r in got.orderBy("k").collect()] == list(range(6, 3006))


def test_surrogate_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "name string")
    assert assign_surrogate_keys(empty, "id", ["name"]).count() == 0


def _target(spark):
    return spark.createDataFrame(
        [(1, "a", "x", T0), (2, "b", None, T0), (3, "c", "z", T0)],
        "id long, key string, val string, load_dttm timestamp_ntz",
    )


def test_upsert_updates_null_safely_inserts_after_max_and_keeps_the_rest(spark):
    source = spark.createDataFrame(
        [("a", "x"), ("b", None), ("c", None), ("e", "new"), ("d", "new")], "key string, val string"
    )
    out = upsert(_target(spark), source, ["key"], ["val"], id_col="id", run_ts=T1)
    got = {r["key"]: (r["id"], r["val"], r["load_dttm"]) for r in out.collect()}
    assert got == {
        "a": (1, "x", T0),  # unchanged: keeps its stamp
        "b": (2, None, T0),  # NULL to NULL is no change
        "c": (3, None, T1),  # a value set to NULL is a change
        "d": (4, "new", T1),  # new keys numbered after the maximum, in key order
        "e": (5, "new", T1),
    }


def test_upsert_restamp_always_and_greatest_combine(spark):
    source = spark.createDataFrame([("a", "w"), ("c", "zz")], "key string, val string")
    always = upsert(_target(spark), source, ["key"], ["val"], id_col="id", run_ts=T1, restamp="always")
    assert {r["key"]: r["load_dttm"] for r in always.collect()} == {"a": T1, "b": T0, "c": T1}
    greatest = upsert(_target(spark), source, ["key"], ["val"], id_col="id", run_ts=T1, combine="greatest")
    got = {r["key"]: (r["val"], r["load_dttm"]) for r in greatest.collect()}
    assert got == {"a": ("x", T0), "b": (None, T0), "c": ("zz", T1)}


def test_update_from_never_inserts(spark):
    target = _target(spark).drop("load_dttm")
    source = spark.createDataFrame([("a", "q"), ("new", "q")], "key string, val string")
    out = update_from(target, source, ["key"], ["val"])
    assert sorted((r["id"], r["val"]) for r in out.collect()) == [(1, "q"), (2, None), (3, "z")]


def test_pick_greatest_treats_null_as_lowest(spark):
    df = spark.createDataFrame(
        [("k", None, 5), ("k", "a", None), ("k", "a", 1), ("j", None, None)], "key string, a string, b int"
    )
    got = {r["key"]: (r["a"], r["b"]) for r in pick_greatest(df, ["key"], ["a", "b"]).collect()}
    assert got == {"k": ("a", 1), "j": (None, None)}


def test_top_value_counts_null_and_breaks_ties_smallest_null_last(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (1, "b"), (1, "b"), (1, "c"), (2, None), (2, "z"), (3, None), (3, None), (3, "a")],
        "g int, v string",
    )
    got = {r["g"]: r["v"] for r in top_value(df, ["g"], "v").collect()}
    assert got == {1: "b", 2: "z", 3: None}


def test_top_value_compares_numbers_as_numbers(spark):
    df = spark.createDataFrame([(1, 10), (1, 2)], "g int, v long")
    assert top_value(df, ["g"], "v").collect()[0]["v"] == 2


def test_check_constraints_counts_each_violation(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (3, None), (4, "a")], "id long, key string"
    )
    checks = check_constraints(
        df, "t", not_null={"null_id": ["id"], "null_key": ["key"]},
        unique={"duplicate_id": ["id"], "duplicate_key": ["key"]},
    )
    got = {r["check_name"]: r["violations"] for r in checks.collect()}
    assert got == {"null_id": 1, "null_key": 1, "duplicate_id": 1, "duplicate_key": 1}


def test_sample_rows_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "order_id")
    a = {r[0] for r in sample_rows(df.repartition(3), 0.05, 17, "order_id").collect()}
    b = {r[0] for r in sample_rows(df.repartition(11), 0.05, 17, "order_id").collect()}
    assert a == b
    assert abs(len(a) - 1000) < 4 * (20000 * 0.05 * 0.95) ** 0.5 + 1


def test_natural_keys_resolve_without_travelling(spark, capsys):
    """Names and descriptions take no part in an exchange, and keys split differently stay apart."""
    day = dt.date(2024, 1, 1)
    wh = Warehouse(
        d_craftsman=spark.createDataFrame([(1, "ab", "c"), (2, "a", "bc")], "craftsman_id long, craftsman_name string, craftsman_email string"),
        d_product=spark.createDataFrame(
            [(1, "Mug", "Blue", Decimal("5.00")), (2, "Mug", "Blue", Decimal("6.00"))],
            "product_id long, product_name string, product_description string, product_price decimal(15,2)",
        ),
        d_customer=spark.createDataFrame([(7, "Ann", "a@example.com")], "customer_id long, customer_name string, customer_email string"),
        f_order=None,
    )
    record = lambda **values: {**dict.fromkeys(RECORD_COLUMNS), **values}
    order = {"product_name": "Mug", "product_description": "Blue", "customer_name": "Ann", "customer_email": "a@example.com", "order_created_date": day}
    rows = [
        record(**order, craftsman_name="ab", craftsman_email="c", product_price=Decimal("5.00"), order_status="created"),
        record(**order, craftsman_name="ab", craftsman_email="c", product_price=Decimal("5.00"), order_status="done"),
        record(**order, craftsman_name="a", craftsman_email="bc", product_price=Decimal("6.00")),
        record(**order, craftsman_name="a", craftsman_email=None, product_price=Decimal("6.00")),
    ]
    facts = fact_rows(spark.createDataFrame(rows, RECORD), wh)
    assert sorted(map(tuple, facts.collect())) == [(1, 1, 7, day, None, "done"), (2, 2, 7, day, None, None)]
    facts.explain("formatted")
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\n*\(\d+\) Exchange", part)]
    assert exchanges and not any("_name" in e or "description" in e for e in exchanges)


def test_only_records_of_shared_order_ids_are_compared(spark, capsys):
    """Repeats go, whether they come from the orders, from a side table or from orders without an id."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}

    def rows(name, *values):
        schema = SOURCE_SCHEMAS[name]
        tables[name] = spark.createDataFrame([{**dict.fromkeys(schema.fieldNames()), **v} for v in values], schema)

    rows("wide_orders", *[{"order_id": i, "customer_name": n} for i, n in [(1, "A"), (1, "A"), (1, "B"), (2, "A"), (None, "A"), (None, "A")]])
    rows("ext_orders", {"order_id": 3, "customer_id": 8}, {"order_id": 1, "customer_id": 9})
    rows("ext_customers", *[{"customer_id": i, "customer_name": n} for i, n in [(8, "C"), (8, "C"), (8, "D"), (9, "A")]])
    records = conformed_records(SourceTables(**tables))
    got = [(r.order_id, r.customer_id, r.customer_name) for r in records.collect()]
    assert sorted(got, key=str) == sorted(
        [(1, None, "A"), (1, None, "B"), (2, None, "A"), (None, None, "A"), (3, 8, "C"), (3, 8, "D"), (1, 9, "A")], key=str
    )
    records.explain("formatted")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    whole = union_sources(*[layout_records(SourceTables(**tables), layout) for layout in LAYOUTS])
    assert records.exceptAll(whole).isEmpty() and whole.exceptAll(records).isEmpty()
    assert re.match(r"\s*Union", plan)
