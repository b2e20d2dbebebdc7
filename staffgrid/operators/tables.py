"""Generic table maintenance driven by the declared table metadata.

Optimistic edits arrive as change records ``(seq, op, before, after)`` where
``before`` and ``after`` are whole rows. An update or delete applies only when
the stored row still equals ``before`` in every column (null equal to null,
strings exact). Inserts take generated ids that grow with ``seq``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.change import Change, next_ids, settle_earliest
from staffgrid.schema import CORE_TABLES, REFERENCES, TableSpec
from staffgrid.workspace import checkpointed


def _rows_equal(left: str, right: str, columns: list[str]) -> Column:
    """Null-safe equality of two row structs, column by column."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _expand(row: str, columns: list[str]) -> list[Column]:
    return [F.col(f"{row}.{c}").alias(c) for c in columns]


def insert_rows(table: DataFrame, changes: DataFrame, spec: TableSpec,
                high_water: int | None = None) -> Change:
    """Append the rows of insert records with generated keys; nothing validated.

    Keys are ``H + 1 + seq - m``; ``high_water`` replaces H, the largest
    stored key, when deleted keys must not come back.
    """
    ins = changes.filter(F.col("op") == "insert")
    key = spec.key
    cols = spec.columns
    ins = ins.withColumn("_id", next_ids(table, key, ins, high_water=high_water))
    added = ins.select(F.col("_id").alias(key), *_expand("after", cols[1:]))
    out = ins.select("seq", F.lit("applied").alias("outcome"), F.col("_id").alias(key))
    return Change(table.select(*cols).unionByName(added), out)


def _tries(table: DataFrame, changes: DataFrame, ops: tuple[str, ...], spec: TableSpec) -> DataFrame:
    """Per change: whether it is its key's first try and whether it applies.

    Adds ``_key`` (before's key), ``tried`` and ``outcome`` ('applied' or
    'conflict'). The stored table is joined once on the key.
    """
    key, cols = spec.key, spec.columns
    req = (changes.filter(F.col("op").isin(*ops))
           .withColumn("_key", F.col(f"before.{key}")))
    req = settle_earliest(req, "_key")
    stored = table.select(F.col(key).alias("_key"), F.struct(*cols).alias("_stored"))
    req = req.join(stored, "_key", "left")
    ok = F.col("tried") & F.col("_stored").isNotNull() & _rows_equal("_stored", "before", cols)
    return req.withColumn("outcome", F.when(ok, "applied").otherwise("conflict"))


def _apply_tries(table: DataFrame, tries: DataFrame, spec: TableSpec) -> DataFrame:
    key, cols = spec.key, spec.columns
    applied = tries.filter(F.col("outcome") == "applied")
    deletes = applied.filter(F.col("op") == "delete").select(F.col("_key").alias(key))
    updates = (applied.filter(F.col("op") == "update")
               .select(F.col("_key").alias(key), F.col("after").alias("_after"),
                       F.lit(True).alias("_hit")))
    kept = table.select(*cols).join(deletes, key, "left_anti")
    hit = F.col("_hit").isNotNull()
    return (kept.join(updates, key, "left")
            .select(F.col(key), *[F.when(hit, F.col(f"_after.{c}")).otherwise(F.col(c)).alias(c)
                                  for c in cols[1:]]))


def update_if_unchanged(table: DataFrame, changes: DataFrame, spec: TableSpec) -> Change:
    """Apply updates whose original still matches the stored row; else conflict.

    Per key only the smallest-seq update is tried. An applied update replaces
    every column but the key, so a field may become null.
    """
    tries = _tries(table, changes, ("update",), spec)
    return Change(_apply_tries(table, tries, spec),
                  tries.select("seq", "outcome", F.col("_key").alias(spec.key)))


def delete_if_unchanged(table: DataFrame, changes: DataFrame, spec: TableSpec) -> Change:
    """Delete rows whose original still matches; else conflict."""
    tries = _tries(table, changes, ("delete",), spec)
    return Change(_apply_tries(table, tries, spec),
                  tries.select("seq", "outcome", F.col("_key").alias(spec.key)))


def _attempt(table: DataFrame, changes: DataFrame, spec: TableSpec) -> tuple[Change, bool]:
    """All changes of one table applied, and whether that breaks nothing.

    Conflicts are looked for first; the written rows are checked only if there
    are none. Stored rows that the batch leaves alone are never checked.
    """
    key = spec.key
    inserted = insert_rows(table, changes, spec)
    tries = checkpointed(_tries(table, changes, ("update", "delete"), spec))
    changed = _apply_tries(inserted.table, tries, spec)
    outcomes = inserted.outcomes.unionByName(tries.select("seq", "outcome", F.col("_key").alias(key)))
    right = tries.filter(F.col("outcome") == "conflict").isEmpty()
    if right:
        updated = tries.filter(F.col("op") == "update").select(F.col("_key").alias(key))
        written = changed.join(inserted.outcomes.select(key).unionByName(updated), key, "left_semi")
        right = check_constraints(written, spec).isEmpty()
    return Change(changed, outcomes), right


def _rolled_back(table: DataFrame, attempt: Change, spec: TableSpec) -> Change:
    outcome = F.when(F.col("outcome") == "conflict", "conflict").otherwise("rolled_back")
    return Change(table.select(*spec.columns), attempt.outcomes.withColumn("outcome", outcome))


def apply_changeset(table: DataFrame, changes: DataFrame, spec: TableSpec) -> tuple[Change, DataFrame]:
    """Apply inserts, updates and deletes all or nothing.

    Updates and deletes share their key's single try. If any change conflicts,
    or a row that the batch writes breaks a rule of :func:`check_constraints`,
    the output is the input table and nothing counts as applied. Faults of
    other stored rows don't matter. The decision is taken before the outputs
    are planned. Returns the change and a one-row ``(applied_rows, committed)``
    report.
    """
    change, committed = _attempt(table, changes, spec)
    if not committed:
        change = _rolled_back(table, change, spec)
    report = change.outcomes.agg(
        F.count_if(F.col("outcome") == "applied").cast("bigint").alias("applied_rows"),
        F.lit(committed).alias("committed"))
    return change, report


def apply_changesets(tables: dict[str, DataFrame], changes: dict[str, DataFrame]) -> tuple[dict[str, Change], bool]:
    """Apply change records to several core tables, all of them or none.

    Each table's batch is tried as in :func:`apply_changeset`; if any table has
    a conflict or a broken rule, every table is returned unchanged.
    """
    tried = {name: _attempt(tables[name], batch, CORE_TABLES[name]) for name, batch in changes.items()}
    committed = all(right for _, right in tried.values())
    return {name: change if committed else _rolled_back(tables[name], change, CORE_TABLES[name])
            for name, (change, _) in tried.items()}, committed


def apply_in_passes(table: DataFrame, changes: DataFrame, spec: TableSpec) -> Change:
    """All inserts, then all updates, then all deletes, each on the table that the pass before left.

    Refused changes don't stop the others. Only each pass's few tries are
    stored; the table itself is read and written once.
    """
    inserted = insert_rows(table, changes, spec)
    table, outcomes = inserted.table, inserted.outcomes
    for op in ("update", "delete"):
        tries = checkpointed(_tries(table, changes, (op,), spec))
        table = _apply_tries(table, tries, spec)
        outcomes = outcomes.unionByName(tries.select("seq", "outcome", F.col("_key").alias(spec.key)))
    return Change(table, outcomes)


def merge_snapshot(table: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert whole rows by key, incoming rows winning; originals are not checked.

    ``incoming`` holds ``(seq, row)``; for a key given several times the
    largest seq wins. Fields of ``row`` that the table lacks become new
    columns, null for the stored rows.
    """
    key = spec.key
    fields = [f.name for f in incoming.schema["row"].dataType.fields]
    latest = (incoming.filter(F.col(f"row.{key}").isNotNull())
              .groupBy(F.col(f"row.{key}").alias(key))
              .agg(F.max_by("row", "seq").alias("row"))
              .select(*_expand("row", fields)))
    kept = table.join(latest.select(key), key, "left_anti")
    merged = kept.unionByName(latest, allowMissingColumns=True)
    return merged.select(*table.columns, *[c for c in fields if c not in table.columns])


def incoming_rows(changes: DataFrame) -> DataFrame:
    """The after rows of insert and update records, as merge input."""
    return (changes.filter(F.col("op").isin("insert", "update"))
            .select("seq", F.col("after").alias("row")))


def diff_snapshots(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows added, deleted or modified between two snapshots, by key.

    One full outer join on the key; rows equal in every column (null equal to
    null) are dropped.
    """
    key, cols = spec.key, spec.columns
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("before_row"))
    a = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("after_row"))
    j = b.join(a, "_k", "full_outer")
    change = (F.when(F.col("before_row").isNull(), "added")
              .when(F.col("after_row").isNull(), "deleted")
              .when(~_rows_equal("before_row", "after_row", cols), "modified"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(F.col("_k").alias(key), "change", "before_row", "after_row"))


def find_by_key(table: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose key is in ``keys`` (one column named as the key), once each."""
    return table.select(*spec.columns).join(keys.select(spec.key), spec.key, "left_semi")


def check_constraints(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Duplicate keys, nulls in required columns and over-long text of one table.

    One row per distinct (table_name, row_id, column_name, rule). Null and
    length rules are row-local; only duplicate keys need a grouped count, and
    only the violations are de-duplicated.
    """
    key = spec.key
    dup = (table.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .select(F.col(key).alias("row_id"), F.lit(key).alias("column_name"),
                   F.lit("duplicate_key").alias("rule")))
    checks = []
    for c in spec.required:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                          F.lit("null_required").alias("rule"))))
    for c, n in spec.max_lengths.items():
        checks.append(F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                       F.lit("too_long").alias("rule"))))
    local = (table.select(F.col(key).alias("row_id"),
                          F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_v"))
             .filter(F.size("_v") > 0)
             .select("row_id", F.explode("_v").alias("_v"))
             .select("row_id", "_v.column_name", "_v.rule"))
    return (dup.unionByName(local).distinct()
            .select(F.lit(spec.name).alias("table_name"), F.col("row_id").cast("bigint"),
                    "column_name", "rule"))


def check_all_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """check_constraints over several core tables, by name."""
    parts = [check_constraints(df, CORE_TABLES[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null id column points at no row of the referenced table."""
    parts = []
    for child, column, parent in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        pkey = CORE_TABLES[parent].key
        ckey = CORE_TABLES[child].key
        # An anti join needs no de-duplicated right side.
        targets = tables[parent].select(F.col(pkey).alias(column))
        orphans = (tables[child].filter(F.col(column).isNotNull())
                   .join(targets, column, "left_anti")
                   .select(F.lit(child).alias("table_name"), F.col(ckey).alias("row_id"),
                           F.lit(column).alias("column_name"), F.col(column).alias("missing_id")))
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts).distinct()
