"""History of the customer report: every published version of a customer-month.

Each refresh adds its own small table of events to the history and touches none of the earlier ones.
An event is a row that entered the report or changed, or one that left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomworks.schemas import REPORT, REPORT_COLUMNS, REPORT_KEY
from loomworks.sources.store import TableStore

EVENTS = T.StructType(
    [T.StructField(f.name, f.dataType) for f in REPORT.fields]
    + [T.StructField("refresh_id", T.LongType()), T.StructField("removed", T.BooleanType())]
)


def report_events(before: DataFrame, after: DataFrame, refresh_id: int) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` in any column, and removed rows."""
    old = before.select(*REPORT_KEY, F.struct(*REPORT_COLUMNS).alias("old"))
    new = after.select(*REPORT_KEY, F.struct(*REPORT_COLUMNS).alias("new"))
    changed = old.join(new, REPORT_KEY, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(
        F.coalesce("new", "old").alias("row"),
        F.lit(refresh_id).cast("long").alias("refresh_id"),
        F.col("new").isNull().alias("removed"),
    ).select("row.*", "refresh_id", "removed")


def record_history(reports: TableStore, history: TableStore) -> None:
    """Add the events of all refreshes in ``reports`` that ``history`` doesn't hold yet.

    A run that stopped after a refresh is made good by the next one.
    """
    last = history.latest()
    done = last.epoch if last else 0
    previous = None
    # One short row for each refresh that was ever run.
    refreshes = reports.commits().where("kind = 'refresh'").orderBy("seq").collect()
    for refresh_id, refresh in enumerate(refreshes, start=1):
        if refresh_id > done and refresh.version != previous:
            after = reports.read("report", REPORT, refresh.version)
            before = reports.read("report", REPORT, previous) if previous else after.limit(0)
            version = history.new_version()
            history.write(version, "events", report_events(before, after, refresh_id))
            history.commit(version, kind="history", epoch=refresh_id)
        previous = refresh.version


def report_versions(history: TableStore) -> DataFrame:
    """All versions with the refresh that published and the one that replaced them (NULL: current)."""
    folders = [f"{row.version}/events" for row in history.commits().select("version").collect()]
    if not folders:
        events = history.spark.createDataFrame([], EVENTS)
    else:
        events = history.spark.read.schema(EVENTS).parquet(*folders)
    following = F.lead("refresh_id").over(Window.partitionBy(*REPORT_KEY).orderBy("refresh_id"))
    return events.withColumn("replaced_by", following).where("not removed").drop("removed")
