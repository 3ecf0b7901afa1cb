"""MERGE for immutable Parquet tables: match on a key, update, insert with new ids, never delete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomworks.functions import stamp_load_time
from loomworks.operators.keys import assign_surrogate_keys, max_id
from loomworks.operators.lineage import checkpointed


class RepeatedKeys(ValueError):
    """A merge's source holds several rows for one key, so it is unclear which should win."""


def _null_safe_equal(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    update: list[str],
    id_col: str | None = None,
    run_ts: dt.datetime | None = None,
    stamp_col: str | None = "load_dttm",
    restamp: str = "changed",
    combine: str = "replace",
    insert: bool = True,
    id_order: list | None = None,
    target_empty: bool = False,
    last_id: int | None = None,
) -> DataFrame:
    """Return the next version of ``target`` after merging ``source`` into it.

    ``source`` must hold no NULL key (callers reject those first). If two of its rows have one key,
    a merge raises :class:`RepeatedKeys` and nothing is written; a first load skips this check,
    since it has nothing to match.
    A matched row keeps its id; its ``update`` columns take the source's values (``combine='replace'``,
    NULLs included) or the greater of the two tuples (``combine='greatest'``, NULLs lowest, which
    makes repeated merges independent of arrival order). Its stamp becomes ``run_ts`` when a value
    changed, compared null-safely (``restamp='changed'``), or whenever it is matched
    (``restamp='always'``). Unmatched source rows are inserted (unless ``insert=False``) with ids
    after the current maximum in ``id_order`` (default: ``key``) order. Unmatched target rows stay.
    ``target_empty=True`` states that ``target`` has no rows (a first load), which skips the join.
    ``last_id`` is the largest id given so far, if ``target`` is only a part of its table.
    """
    if restamp not in ("changed", "always"):
        raise ValueError("restamp must be 'changed' or 'always'")
    if combine not in ("replace", "greatest"):
        raise ValueError("combine must be 'replace' or 'greatest'")
    columns = target.columns
    if not target_empty:
        # The batch feeds a check and up to two joins (matches and new keys); materialise it once.
        source = checkpointed(source.select(*key, *update))
        repeated = source.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise RepeatedKeys(f"several source rows match one key: {[tuple(r)[:-1] for r in repeated]}")
    new = {c: f"_new_{c}" for c in update}
    src = source.select(*key, *[F.col(c).alias(new[c]) for c in update]).withColumn(
        "_matched", F.lit(True)
    )

    # Matched and untouched target rows: one left join of the target to the (smaller) batch.
    joined = target.join(src, key, "left")
    matched = F.col("_matched").isNotNull()
    if combine == "replace":
        values = {c: F.when(matched, F.col(new[c])).otherwise(F.col(c)) for c in update}
    else:
        old_t = F.struct(*[F.col(c).alias(c) for c in update])
        new_t = F.struct(*[F.col(new[c]).alias(c) for c in update])
        best = F.when(matched, F.greatest(old_t, new_t)).otherwise(old_t)
        values = {c: best[c] for c in update}
    if update:
        same = _all(*[_null_safe_equal(F.col(c), values[c]) for c in update])
        changed = matched & ~same
    else:
        changed = F.lit(False)
    out = {c: values.get(c, F.col(c)) for c in columns}
    if stamp_col and stamp_col in columns:
        hit = matched if restamp == "always" else changed
        out[stamp_col] = F.when(hit, stamp_load_time(run_ts)).otherwise(F.col(stamp_col))
    existing = joined.select(*[out[c].alias(c) for c in columns])
    if not insert:
        return existing
    if target_empty:
        existing = None

    # New keys: an anti-join that reads only the target's key columns.
    fresh = source.select(*key, *update)
    if not target_empty:
        fresh = fresh.join(target.select(*key), key, "left_anti")
    if stamp_col and stamp_col in columns:
        fresh = fresh.withColumn(stamp_col, stamp_load_time(run_ts))
    if id_col:
        fresh = assign_surrogate_keys(
            fresh,
            id_col,
            id_order or key,
            start_after=last_id if last_id is not None else 0 if target_empty else max_id(target, id_col),
        )
    missing = [c for c in columns if c not in fresh.columns]
    fresh = fresh.select(
        *[
            F.lit(None).cast(target.schema[c].dataType).alias(c) if c in missing else F.col(c)
            for c in columns
        ]
    )
    return fresh if existing is None else existing.unionByName(fresh)


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def update_from(target: DataFrame, source: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Joined UPDATE: matched rows take ``columns`` from ``source``; ids kept, nothing inserted."""
    return upsert(target, source, key, columns, stamp_col=None, insert=False)
