"""Bulk changes: a new table snapshot plus one outcome per request.

A request batch replaces one-click-at-a-time edits. Requests carry a unique,
ordered ``seq``. Applying a batch never mutates a table; it yields a
:class:`Change` whose ``table`` is the new snapshot and whose ``outcomes`` say
what happened to each request (``applied``, ``superseded`` when a later request
for the same row wins, ``not_found`` or a refusal).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.skew import join_per_key


@dataclass
class Change:
    table: DataFrame
    outcomes: DataFrame


def next_ids(table: DataFrame, key: str, requests: DataFrame, seq: str = "seq",
             row_seq: str | None = None, high_water: int | None = None) -> Column:
    """Generated ids for new rows: ``H + 1 + seq - m``.

    H is the table's largest key (0 when empty) and m the smallest seq of the
    request batch. Ids grow with request order, need no global sort, and never
    collide with stored keys. Both scalars are planned as scalar subqueries,
    computed once by partial aggregation. ``row_seq`` names the seq of the
    row being numbered when it differs from the batch's ``seq`` column.
    Pass ``high_water`` (the largest id ever issued) to never reuse the id of
    a deleted row.
    """
    high = (F.lit(high_water).cast("bigint") if high_water is not None
            else table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar())
    low = requests.agg(F.min(seq).cast("bigint")).scalar()
    return (high + F.lit(1) + F.col(row_seq or seq) - low).cast("bigint")


def settle_latest(requests: DataFrame, target: str, verdict: str = "verdict",
                  seq: str = "seq") -> DataFrame:
    """Turn per-request verdicts into final outcomes, the largest seq winning.

    ``verdict`` is 'valid' or a refusal. Among valid requests for one target the
    largest seq becomes 'applied' and the others 'superseded'; refusals pass
    through. Adds column ``outcome``. The per-target maximum is a partial
    aggregate joined back, so a target with very many requests is combined
    map-side and its join partition can be split by adaptive skew handling.
    """
    winners = (requests.filter(F.col(verdict) == "valid")
               .groupBy(target).agg(F.max(seq).alias("_win_seq")))
    joined = join_per_key(requests, winners, [target])
    outcome = (F.when(F.col(verdict) != "valid", F.col(verdict))
               .when(F.col(seq) == F.col("_win_seq"), "applied")
               .otherwise("superseded"))
    return joined.withColumn("outcome", outcome).drop("_win_seq")


def settle_known(requests: DataFrame, stored: DataFrame, target: str, refusal: Column | None = None) -> DataFrame:
    """Outcomes of requests whose target must be stored, the largest seq winning.

    ``stored`` has one row per value of ``target``; its other columns are added.
    Requests on other targets are 'not_found', and those with a ``refusal`` get
    that. What a target decides is gathered first, so that requests meet it in
    one join; a second join on the same key would keep a hot one in one task.
    """
    refused = F.lit(None).cast("string") if refusal is None else refusal
    asked = requests.groupBy(target).agg(F.max(F.when(refused.isNull(), F.col("seq"))).alias("_win_seq"))
    joined = join_per_key(requests, asked.join(stored.withColumn("_stored", F.lit(True)), target), [target])
    outcome = (F.when(F.col("_stored").isNull(), "not_found").when(refused.isNotNull(), refused)
               .when(F.col("seq") == F.col("_win_seq"), "applied").otherwise("superseded"))
    return joined.withColumn("outcome", outcome).drop("_stored", "_win_seq")


def settle_earliest(requests: DataFrame, target: str, seq: str = "seq") -> DataFrame:
    """Mark, per target, the smallest-seq request as tried (column ``tried``)."""
    first = requests.groupBy(F.col(target).alias("_t")).agg(F.min(seq).alias("_first_seq"))
    joined = requests.join(first, on=F.col(target).eqNullSafe(F.col("_t")), how="left")
    return (joined.withColumn("tried", F.col(seq) == F.col("_first_seq"))
            .drop("_t", "_first_seq"))
