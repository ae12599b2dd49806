"""Reading, checking and repairing versioned history tables.

Sequence questions — the next or previous version of a key — go through
``with_neighbors``, which splits a key's versions across time buckets, so a
key with very many versions is not processed by a single task.  Per-key
summaries are aggregations (combined map-side) joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.operators.keys import latest_per_key, versions, with_neighbors

def point_in_time(history: DataFrame, at) -> DataFrame:
    """Each id's state as of ``at``: its row with the greatest version <= ``at``.

    Ties on the version go to the active row.  Expiry is not used, because
    closed intervals of a history may overlap.
    """
    at_col = at if isinstance(at, Column) else P.ts_literal(at)
    rows = history.where(F.col(S.VERSION).isNotNull() & (F.col(S.VERSION) <= at_col))
    return latest_per_key(rows, S.KEY, S.VERSION, latest_first=[S.ACTIVE])


def version_counts(history: DataFrame) -> DataFrame:
    """Per id: distinct versions, rows, first and last version, active rows."""
    return history.groupBy(S.KEY).agg(
        F.count_distinct(S.VERSION).cast("long").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.min(S.VERSION).alias("first_version"),
        F.max(S.VERSION).alias("last_version"),
        F.count_if(F.col(S.ACTIVE)).alias("active_rows"),
    )


def _text(c: str, dtype) -> Column:
    if dtype.typeName() == "struct":
        return F.to_json(F.col(c))
    return F.col(c).cast("string")


def version_changes(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Column-level change log between consecutive versions of each id.

    One row per changed column: ``id, from_version, to_version, column_name,
    old_value, new_value`` with values as text (structs as JSON).  Where
    several rows share a version the active one is used.  NULLs compare
    equal to NULLs.
    """
    columns = columns or [c for c in S.NON_KEY_COLUMNS if c != S.VERSION]
    v = versions(history, S.KEY, S.VERSION, prefer=[F.col(S.ACTIVE)])
    n = with_neighbors(v, S.KEY, S.VERSION, columns, nxt=False).where(F.col("has_prev"))
    types = {f.name: f.dataType for f in history.schema.fields}
    changes = []
    for c in columns:
        old = f"prev_{c}"
        changes.append(
            F.when(
                ~F.col(old).eqNullSafe(F.col(c)),
                F.struct(
                    F.lit(c).alias("column_name"),
                    _text(old, types[c]).alias("old_value"),
                    _text(c, types[c]).alias("new_value"),
                ),
            )
        )
    exploded = n.select(
        S.KEY,
        F.col(f"prev_{S.VERSION}").alias("from_version"),
        F.col(S.VERSION).alias("to_version"),
        F.explode(F.filter(F.array(*changes), lambda x: x.isNotNull())).alias("_c"),
    )
    return exploded.select(S.KEY, "from_version", "to_version", "_c.column_name", "_c.old_value", "_c.new_value")


def integrity_report(history: DataFrame) -> DataFrame:
    """Per id, each broken law of a history table and how many rows it involves.

    Problems: ``no_active``, ``many_active``, ``repeated_version``,
    ``null_version``, ``active_not_newest``, ``open_closed``.
    """
    open_end = P.open_end()
    open_closed = (~F.col(S.ACTIVE) & (F.col(S.EXPIRY) == open_end)) | (
        F.col(S.ACTIVE) & ~F.col(S.EXPIRY).eqNullSafe(open_end)
    )
    per_version = history.groupBy(S.KEY, S.VERSION).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(S.ACTIVE)).alias("n_active"),
        F.count_if(F.coalesce(open_closed, F.lit(False))).alias("n_open_closed"),
    )
    has_v = F.col(S.VERSION).isNotNull()
    per_id = per_version.groupBy(S.KEY).agg(
        F.sum("n").alias("n"),
        F.sum("n_active").alias("active"),
        F.sum(F.when(has_v & (F.col("n") >= 2), F.col("n")).otherwise(0)).alias("repeated"),
        F.sum(F.when(~has_v, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(has_v, F.col("n_active")).otherwise(0)).alias("active_versioned"),
        F.max_by("n_active", S.VERSION).alias("active_at_newest"),
        F.sum("n_open_closed").alias("open_closed"),
    )
    not_newest = F.col("active_versioned") - F.coalesce(F.col("active_at_newest"), F.lit(0))
    problems = [
        ("no_active", F.col("active") == 0, F.col("n")),
        ("many_active", F.col("active") >= 2, F.col("active")),
        ("repeated_version", F.col("repeated") > 0, F.col("repeated")),
        ("null_version", F.col("nulls") > 0, F.col("nulls")),
        ("active_not_newest", not_newest > 0, not_newest),
        ("open_closed", F.col("open_closed") > 0, F.col("open_closed")),
    ]
    arr = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("problem"), cnt.cast("long").alias("rows")))
        for name, cond, cnt in problems
    ])
    return per_id.select(S.KEY, F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("_p")).select(
        S.KEY, "_p.problem", "_p.rows"
    )


def reconcile_current(current: DataFrame, history: DataFrame) -> DataFrame:
    """Disagreements between a current table and the active history rows.

    Pairs are matched on (id, updated_on); NULLs never match.  Issues:
    ``only_current``, ``only_history``, ``payload_differs`` — one row per
    (id, issue).
    """
    cols = S.BUSINESS_COLUMNS
    c = current.select(F.col(S.KEY).alias("_cid"), F.col(S.VERSION).alias("_cv"), F.struct(*cols).alias("_c"))
    h = history.where(F.col(S.ACTIVE)).select(
        F.col(S.KEY).alias("_hid"), F.col(S.VERSION).alias("_hv"), F.struct(*cols).alias("_h")
    )
    j = c.join(h, (F.col("_cid") == F.col("_hid")) & (F.col("_cv") == F.col("_hv")), "full_outer")
    issue = (
        F.when(F.col("_hid").isNull(), F.lit("only_current"))
        .when(F.col("_cid").isNull(), F.lit("only_history"))
        .when(~F.col("_c").eqNullSafe(F.col("_h")), F.lit("payload_differs"))
    )
    return (
        j.select(F.coalesce("_cid", "_hid").alias(S.KEY), issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .distinct()
    )


def reopen_orphans(history: DataFrame) -> DataFrame:
    """Reopen the newest version of every key left without an active row.

    Rows at such a key's greatest non-NULL version become active with the
    open-end expiry; keys whose versions are all NULL, and all other rows,
    are unchanged.
    """
    summary = history.groupBy(S.KEY).agg(
        F.bool_or(F.col(S.ACTIVE)).alias("_any_active"), F.max(S.VERSION).alias("_newest")
    ).where(~F.col("_any_active"))
    j = history.join(summary.select(S.KEY, "_newest"), S.KEY, "left")
    reopen = F.coalesce(F.col(S.VERSION) == F.col("_newest"), F.lit(False))
    out = []
    for c in history.columns:
        if c == S.ACTIVE:
            out.append(F.when(reopen, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == S.EXPIRY:
            out.append(F.when(reopen, P.open_end()).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def _next_versions(df: DataFrame) -> DataFrame:
    """(id, updated_on, next_updated_on) over the distinct non-NULL versions."""
    v = df.where(F.col(S.VERSION).isNotNull()).select(S.KEY, S.VERSION).distinct()
    return with_neighbors(v, S.KEY, S.VERSION, [S.VERSION], prev=False).select(
        S.KEY, S.VERSION, F.col(f"next_{S.VERSION}").alias("_next")
    )


def repair_expiry(history: DataFrame) -> DataFrame:
    """Close every version one second before the next version of its id.

    Rows below their id's newest version become inactive and expire at the
    next greater version minus one second; rows at the newest version and
    rows with a NULL version keep their values.  Afterwards the intervals of
    an id's distinct versions do not overlap.
    """
    j = history.join(_next_versions(history), [S.KEY, S.VERSION], "left")
    has_next = F.col("_next").isNotNull()
    out = []
    for c in history.columns:
        if c == S.ACTIVE:
            out.append(F.when(has_next, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c == S.EXPIRY:
            out.append(F.when(has_next, P.one_second_before("_next")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def _as_history(df: DataFrame, next_col: str) -> DataFrame:
    """Rows with their next version as history rows (active when there is none)."""
    has_next = F.col(next_col).isNotNull()
    cols = []
    for c in S.HISTORY_COLUMNS:
        if c == S.ACTIVE:
            cols.append((~has_next).alias(c))
        elif c == S.EXPIRY:
            cols.append(F.when(has_next, P.one_second_before(next_col)).otherwise(P.open_end()).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def rebuild_from_lake(lake: DataFrame) -> DataFrame:
    """The whole history rebuilt from an append-only lake in one pass.

    One row per (id, updated_on) (NULLs ignored), taken from the earliest
    load; each version closes one second before the next, the newest is
    open.
    """
    rows = lake.where(F.col(S.KEY).isNotNull() & F.col(S.VERSION).isNotNull())
    first = latest_per_key(rows, [S.KEY, S.VERSION], S.VERSION, earliest_first=[S.LOAD_TIME])
    n = with_neighbors(first, S.KEY, S.VERSION, [S.VERSION], prev=False)
    return _as_history(n, f"next_{S.VERSION}")


def compact(history: DataFrame) -> DataFrame:
    """Drop versions whose payload equals the version just before them.

    One row per (id, updated_on) is considered (active preferred); a row is
    dropped when every business column but the version equals the previous
    row's (NULLs equal).  Kept rows are re-linked: each expires one second
    before the next kept version, the last is open and active.
    """
    payload = [c for c in S.BUSINESS_COLUMNS if c != S.VERSION]
    v = versions(history, S.KEY, S.VERSION, prefer=[F.col(S.ACTIVE)])
    v = v.withColumn("_payload", F.struct(*payload))
    n = with_neighbors(v, S.KEY, S.VERSION, ["_payload"], nxt=False)
    kept = n.where(~F.col("has_prev") | ~F.col("prev__payload").eqNullSafe(F.col("_payload")))
    kept = kept.select(*history.columns)
    k = with_neighbors(kept, S.KEY, S.VERSION, [S.VERSION], prev=False)
    return _as_history(k, f"next_{S.VERSION}")


def flag_form_to_expiry_form(direct_history: DataFrame) -> DataFrame:
    """Convert a flag-form (direct) history to the expiry form.

    Coordinates become bigint (truncated), ``location`` JSON text becomes the
    typed struct (NULL for NULL, ``NaN`` or unreadable text); expiry is the
    open end for active rows, else the next greater version of the id minus
    one second (NULL if none).  ``arrest_date`` is dropped.
    """
    loc_text = F.col("location")
    ok = loc_text.isNotNull() & P.is_json_object(loc_text)
    raw = F.from_json(loc_text, S.RAW_LOCATION)
    ha = raw["human_address"]
    typed_loc = F.when(
        ok,
        F.struct(
            P.to_double(raw["latitude"]).alias("latitude"),
            P.to_double(raw["longitude"]).alias("longitude"),
            F.when(P.is_json_object(ha), F.from_json(ha, S.ADDRESS)).alias("human_address"),
        ),
    )
    j = direct_history.join(_next_versions(direct_history), [S.KEY, S.VERSION], "left")
    expiry = F.when(F.col(S.ACTIVE), P.open_end()).otherwise(P.one_second_before("_next"))
    cols = []
    for c in S.HISTORY_COLUMNS:
        if c in ("x_coordinate", "y_coordinate"):
            cols.append(F.col(c).try_cast("long").alias(c))
        elif c == "location":
            cols.append(typed_loc.alias(c))
        elif c == S.EXPIRY:
            cols.append(expiry.alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def current_from_history(history: DataFrame) -> DataFrame:
    """One row per id: its newest active row, else its newest row."""
    best = latest_per_key(history, S.KEY, S.ACTIVE, latest_first=[S.VERSION])
    return best.select(*S.BUSINESS_COLUMNS)


def reconcile_histories(warehouse: DataFrame, direct: DataFrame) -> DataFrame:
    """Versions or active state on which two histories of the same ids disagree.

    Issues per (id, updated_on): ``only_warehouse``, ``only_direct``,
    ``active_differs`` (one has an active row for the version, the other
    not), ``arrest_differs`` (the sets of non-NULL arrest values differ).
    """
    def per_version(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col(S.VERSION).isNotNull())
            .groupBy(S.KEY, S.VERSION)
            .agg(
                F.bool_or(F.col(S.ACTIVE)).alias(f"{tag}_active"),
                F.array_sort(F.collect_set("arrest")).alias(f"{tag}_arrest"),
            )
            .withColumn(f"{tag}_seen", F.lit(True))
        )

    j = per_version(warehouse, "w").join(per_version(direct, "d"), [S.KEY, S.VERSION], "full_outer")
    arr = F.array(
        F.when(F.col("d_seen").isNull(), F.lit("only_warehouse")),
        F.when(F.col("w_seen").isNull(), F.lit("only_direct")),
        F.when(F.col("w_seen") & F.col("d_seen") & (F.col("w_active") != F.col("d_active")), F.lit("active_differs")),
        F.when(F.col("w_seen") & F.col("d_seen") & (F.col("w_arrest") != F.col("d_arrest")), F.lit("arrest_differs")),
    )
    return j.select(S.KEY, S.VERSION, F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("issue"))


def arrest_reversals(history: DataFrame) -> DataFrame:
    """Consecutive versions where the arrest flag went from true to false."""
    rows = history.where(F.col("arrest").isNotNull())
    v = versions(rows, S.KEY, S.VERSION, prefer=[F.col(S.ACTIVE)])
    n = with_neighbors(v, S.KEY, S.VERSION, ["arrest"], nxt=False)
    return n.where(F.col("prev_arrest") & ~F.col("arrest")).select(
        S.KEY, F.col(f"prev_{S.VERSION}").alias("true_version"), F.col(S.VERSION).alias("false_version")
    )


def versions_in_effect(history: DataFrame, start, end) -> DataFrame:
    """Every version in effect at some moment of [start, end), per id.

    A version is in effect from its ``updated_on`` until the id's next
    version (open-ended for the newest); expiry is not used, since closed
    intervals of a history may overlap.  Several rows of one version count
    once (the active one preferred).  Returns the history columns plus
    ``valid_to``.
    """
    s = start if isinstance(start, Column) else P.ts_literal(start)
    e = end if isinstance(end, Column) else P.ts_literal(end)
    v = versions(history, S.KEY, S.VERSION, prefer=[F.col(S.ACTIVE)])
    n = with_neighbors(v, S.KEY, S.VERSION, [], prev=False).where(F.col(S.VERSION) < e)
    valid_to = F.col(f"next_{S.VERSION}")
    return n.where(valid_to.isNull() | (valid_to > s)).select(*S.HISTORY_COLUMNS, valid_to.alias("valid_to"))


def refresh_changes(history: DataFrame, new_current: DataFrame, scope: str = "all") -> DataFrame:
    """What one warehouse refresh changes in the history, row by row.

    ``closed``: an active row the refresh closes; ``expiry_rewritten``: an
    already closed row whose expiry the refresh moves (scope 'all' only);
    ``inserted``: a new open version.  Unchanged rows are not listed.
    """
    from verlake.operators.merge import history_insert_versions, newest_version_per_key

    newest = newest_version_per_key(new_current)
    h = history.join(newest, S.KEY, "left")
    superseded = F.coalesce(F.col("_newest") > F.col(S.VERSION), F.lit(False))
    if scope == "active":
        superseded = superseded & F.col(S.ACTIVE)
    new_expiry = P.one_second_before("_newest")
    change = (
        F.when(superseded & F.col(S.ACTIVE), F.lit("closed"))
        .when(superseded & ~F.col(S.EXPIRY).eqNullSafe(new_expiry), F.lit("expiry_rewritten"))
    )
    old = h.select(S.KEY, S.VERSION, change.alias("change")).where(F.col("change").isNotNull())
    ins = history_insert_versions(history, new_current).select(S.KEY, S.VERSION, F.lit("inserted").alias("change"))
    return old.unionByName(ins)
