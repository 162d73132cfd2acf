"""Type-2 slowly changing dimensions.

A dimension keeps one row per *version* of a business key. A batch row opens
a new version when the key is unseen or when a tracked column differs from
the key's newest version; the previous version then loses its flag and
nothing else. Untracked columns (names, dates of last update) never open a
version, and arrival order, not any date in the row, decides which version
is newest.

Two ways to build the same table:

* :func:`scd2_history` computes the whole history of a backlog of batches in
  one pass with window functions (partition by key, order by batch).
* :func:`scd2_merge` applies one batch to a stored table, touching only keys
  present in the batch; folding it over the batches gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.compare import any_differs
from tidemark.operators.history import scd2_change_feed
from tidemark.operators.latest import first_per_key


@dataclass(frozen=True)
class Scd2Spec:
    """What makes a table type-2: its keys, tracked columns and flag.

    ``columns`` lists the stored value columns in order, keys included; the
    stored table is ``columns + [flag, batch_col]``.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    flag: str = "current"
    batch_col: str = "_batch"
    schema: dict[str, str] = field(default_factory=dict, compare=False)

    @property
    def stored(self) -> list[str]:
        return [*self.columns, self.flag, self.batch_col]

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]


def one_row_per_batch(rows: DataFrame, spec: Scd2Spec, batch: str = "batch_no",
                      arrival: Sequence[str] = ("received_at",)) -> DataFrame:
    """Per key and batch, the row that arrived last (a correction file beats the main file)."""
    return first_per_key(rows, [*spec.keys, batch], [F.col(c).desc() for c in arrival])


def classify_batches(rows: DataFrame, spec: Scd2Spec, batch: str = "batch_no",
                     arrival: Sequence[str] = ("received_at",), null_safe: bool = True,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Each key's row per batch with ``_status``: 'new', 'changed' or 'unchanged'.

    ``rows`` holds conformed batch rows: ``spec.columns`` plus ``batch`` and
    the ``arrival`` ordering columns. Per key and batch the last arrival is
    used (a correction file beats the main file). A row is 'new' when the
    key has no earlier version, 'changed' when a tracked column differs from
    the key's newest version, else 'unchanged'.

    With ``null_safe`` (default) NULL equals NULL and a change to or from NULL
    counts. Then "differs from the newest version" equals "differs from the
    previous batch row", so the test is a ``lag`` over each key's batches:
    one shuffle on the key, no fold. With ``null_safe=False`` (the plain
    ``<>`` rule) equality is not transitive and the newest version must be
    carried along; see :func:`_plain_fold`.
    """
    latest = one_row_per_batch(rows, spec, batch, arrival)
    latest = latest.select(*spec.columns, batch, *[c for c in extra if c not in spec.columns])
    if not null_safe:
        return _plain_fold(latest, spec, batch)
    w = Window.partitionBy(*spec.keys).orderBy(batch)
    first = F.lag(batch).over(w).isNull()
    changed = any_differs([(F.col(c), F.lag(c).over(w)) for c in spec.tracked], null_safe=True)
    return latest.withColumn(
        "_status", F.when(first, "new").when(changed, "changed").otherwise("unchanged"))


def scd2_history(rows: DataFrame, spec: Scd2Spec, batch: str = "batch_no",
                 arrival: Sequence[str] = ("received_at",), null_safe: bool = True,
                 extra: Sequence[str] = ()) -> DataFrame:
    """Type-2 history of a backlog of batches, in one pass.

    Output: one row per version with ``spec.stored`` columns, then
    ``_next_batch`` (batch of the key's next version, NULL on the newest) and
    any ``extra`` columns of the opening row. The flag is true exactly on
    each key's newest version. See :func:`classify_batches` for the rule.
    """
    opened = (classify_batches(rows, spec, batch, arrival, null_safe, extra)
              .where(F.col("_status") != "unchanged").drop("_status"))
    w2 = Window.partitionBy(*spec.keys).orderBy(batch)
    nxt = F.lead(batch).over(w2)
    return opened.select(
        *spec.columns,
        nxt.isNull().alias(spec.flag),
        F.col(batch).cast("int").alias(spec.batch_col),
        nxt.cast("int").alias("_next_batch"),
        *[c for c in extra if c not in spec.columns],
    )


def _plain_fold(latest: DataFrame, spec: Scd2Spec, batch: str) -> DataFrame:
    """Statuses under the plain ``<>`` rule, by a per-key fold.

    Each key's rows (one per batch, so at most as many as there are batches)
    are sorted by batch and folded with ``aggregate``, carrying the newest
    version; a row changes the key when a tracked column is non-NULL on both
    sides and differs. Runs JVM-side; no Python per row.
    """
    vals = [c for c in latest.columns if c not in spec.keys]
    order_first = [batch] + [c for c in vals if c != batch]
    elem = T.StructType([latest.schema[c] for c in order_first])
    out_elem = T.StructType([T.StructField("x", elem), T.StructField("s", T.StringType())])
    grouped = latest.groupBy(*spec.keys).agg(
        F.array_sort(F.collect_list(F.struct(*order_first))).alias("_rows"))

    def step(acc: Column, x: Column) -> Column:
        v = acc["v"]
        change = any_differs([(x[c], v[c]) for c in spec.tracked], null_safe=False)
        status = F.when(v.isNull(), "new").when(change, "changed").otherwise("unchanged")
        entry = F.struct(x.alias("x"), status.alias("s"))
        return F.struct(F.when(status == "unchanged", v).otherwise(x).alias("v"),
                        F.concat(acc["out"], F.array(entry)).alias("out"))

    init = F.struct(F.lit(None).cast(elem).alias("v"),
                    F.array().cast(T.ArrayType(out_elem)).alias("out"))
    out = grouped.select(*spec.keys, F.explode(F.aggregate("_rows", init, step)["out"]).alias("_r"))
    return out.select(*spec.keys, *[F.col("_r.x")[c].alias(c) for c in vals],
                      F.col("_r.s").alias("_status"))


@dataclass
class Scd2Step:
    """Result of applying one batch: the new table, its change rows and counts."""

    table: DataFrame
    changes: DataFrame
    statuses: DataFrame
    cached: list = field(default_factory=list)

    def release(self) -> None:
        """Drop intermediate results persisted for the step's writes."""
        for df in self.cached:
            df.unpersist()


def scd2_merge(target: DataFrame, batch_rows: DataFrame, spec: Scd2Spec, batch_no: int,
               null_safe: bool = True, arrival: Sequence[str] | None = ("received_at",)) -> Scd2Step:
    """Apply one batch to a stored type-2 table.

    ``batch_rows`` are conformed rows of one batch (``spec.columns`` plus the
    ``arrival`` columns); per key the last arrival is used. Each key of the
    batch is 'new', 'changed' or 'unchanged' against its current version;
    new and changed keys open a version flagged current with ``batch_no``,
    and the current row of a changed key loses its flag. Rows of keys absent
    from the batch pass through untouched.

    The batch is joined to the target's *current* rows only, and the result
    also yields the change rows (insert, update pre- and post-image), so the
    full target is read once more only to clear the closed flags.
    """
    keys, flag, bc = list(spec.keys), spec.flag, spec.batch_col
    incoming = batch_rows
    if arrival:
        incoming = first_per_key(batch_rows, keys, [F.col(c).desc() for c in arrival])
    incoming = incoming.select(*spec.columns)
    old = [c for c in spec.columns if c not in keys]
    cur = target.where(F.col(flag)).select(
        *keys, *[F.col(c).alias("_old_" + c) for c in old], F.col(bc).alias("_old_batch"))
    j = incoming.join(cur, keys, "left")
    is_new = F.col("_old_batch").isNull()
    changed = any_differs([(F.col(c), F.col("_old_" + c)) for c in spec.tracked], null_safe)
    j = j.withColumn("_status", F.when(is_new, "new").when(changed, "changed").otherwise("unchanged"))

    opened = j.where(F.col("_status") != "unchanged").select(
        *spec.columns, F.lit(True).alias(flag), F.lit(batch_no).cast("int").alias(bc))
    closing = j.where(F.col("_status") == "changed").select(
        *keys, F.col("_old_batch").alias(bc), F.lit(True).alias("_closing"))
    kept = (target.join(closing, [*keys, bc], "left")
            .select(*spec.columns, (F.col(flag) & F.col("_closing").isNull()).alias(flag), bc))
    table = kept.unionByName(opened)

    closed_cols = [F.col(c) if c in keys else F.col("_old_" + c).alias(c) for c in spec.columns]
    images = F.explode(F.array(
        F.struct(F.lit(True).alias(flag), F.lit("update_preimage").alias("_change_type")),
        F.struct(F.lit(False).alias(flag), F.lit("update_postimage").alias("_change_type"))))
    closed = (j.where(F.col("_status") == "changed")
              .select(*closed_cols, F.col("_old_batch").alias(bc), images.alias("_img"))
              .select(*spec.columns, F.col("_img")[flag].alias(flag), bc, F.col("_img")["_change_type"].alias("_change_type")))
    inserts = opened.withColumn("_change_type", F.lit("insert"))
    changes = (inserts.unionByName(closed)
               .withColumn("_commit_version", F.lit(batch_no).cast("bigint")))
    statuses = j.select(*keys, "_status")
    return Scd2Step(table=table.select(*spec.stored), changes=changes, statuses=statuses)


def scd2_catch_up(target: DataFrame, rows: DataFrame, spec: Scd2Spec, batch: str = "batch_no",
                  arrival: Sequence[str] = ("received_at",), null_safe: bool = True,
                  persist: bool = False) -> Scd2Step:
    """Apply several pending batches to a stored type-2 table in one pass.

    The target's current rows seed each key's sequence, then the pending
    batches follow in batch order and are classified exactly as one
    ``scd2_merge`` per batch would (see :func:`classify_batches`). One
    shuffle on the key handles any number of batches, instead of one join
    and one rewrite per batch. All pending batch numbers must be newer than
    every stored ``_batch``.

    Returns the new table, the change rows of every applied batch (each at
    its own ``_commit_version``) and each key's status per batch. With
    ``persist`` the classified rows are kept for the several writes that
    follow; call ``release()`` afterwards.
    """
    keys, flag, bc = list(spec.keys), spec.flag, spec.batch_col
    nulls = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in arrival]
    seeds = target.where(F.col(flag)).select(
        *spec.columns, F.col(bc).cast(rows.schema[batch].dataType).alias(batch), *nulls,
        F.lit(True).alias("_seed"))
    pending = rows.select(*spec.columns, batch, *arrival, F.lit(False).alias("_seed"))
    classified = classify_batches(seeds.unionByName(pending), spec, batch, arrival, null_safe,
                                  extra=["_seed"])
    cached = []
    if persist:
        classified = classified.persist()
        cached.append(classified)
    chain = classified.where(F.col("_seed") | (F.col("_status") != "unchanged"))
    w = Window.partitionBy(*keys).orderBy(batch)
    chain = chain.select(*spec.columns, F.col(batch).cast("int").alias(bc), "_seed",
                         F.lead(batch).over(w).cast("int").alias("_next_batch"))
    opened = chain.where(~F.col("_seed")).withColumn(flag, F.col("_next_batch").isNull())
    closed_seeds = chain.where(F.col("_seed") & F.col("_next_batch").isNotNull())

    closing = closed_seeds.select(*keys, bc, F.lit(True).alias("_closing"))
    kept = (target.join(closing, [*keys, bc], "left")
            .select(*spec.columns, (F.col(flag) & F.col("_closing").isNull()).alias(flag), bc))
    table = kept.unionByName(opened.select(*spec.stored))

    opened_changes = scd2_change_feed(opened, spec.stored, flag)
    images = F.explode(F.array(
        F.struct(F.lit(True).alias("f"), F.lit("update_preimage").alias("t")),
        F.struct(F.lit(False).alias("f"), F.lit("update_postimage").alias("t"))))
    seed_changes = (closed_seeds.select(*spec.columns, bc, "_next_batch", images.alias("_i"))
                    .select(*spec.columns, F.col("_i.f").alias(flag), bc,
                            F.col("_i.t").alias("_change_type"),
                            F.col("_next_batch").cast("bigint").alias("_commit_version")))
    changes = opened_changes.unionByName(seed_changes)
    statuses = classified.where(~F.col("_seed")).select(*keys, batch, "_status")
    return Scd2Step(table=table, changes=changes, statuses=statuses, cached=cached)
