"""Chat formatting: find who speaks in a transcript and render canonical turns.

A hidden Markov model has the speaker's role as its state. What it sees of a
turn is coarse: a speaker marker such as ``User:``, the length, line breaks, a
question mark. Frequencies come from turns whose role is known, and Viterbi's
algorithm gives each conversation its most likely roles.

All turns are sorted once, and conversations are cut wherever ``SEGMENT`` rows
of that order are full, whatever their turn numbers. The best path through a
segment for each pair of roles at its ends is a small matrix, and a conversation
only joins those; so a single endless conversation is spread like many short ones.

A null or empty text is a turn too. A null turn number comes first; repeated
numbers follow in order of text. Rows without a conversation id are one
conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.shared import ship, stored

ship(__name__)

ROLES = ["system", "user", "assistant"]
#: Names that a transcript may give a speaker.
MARKERS = {"system": "system|instructions?", "user": "user|human|question|q", "assistant": "assistant|ai|bot|answer|a"}
SEGMENT = 1_000                  # most rows in a segment
GROUP_ROWS = 20_000


def marker(role: str) -> str:
    return rf"(?i)^\s*(?:{MARKERS[role]})\s*:\s*"


def observation(text: Column) -> Column:
    """What the model sees of a turn, as a short string."""
    text = F.coalesce(text, F.lit(""))
    named = F.coalesce(*(F.when(text.rlike(marker(r)), r) for r in ROLES), F.lit("-"))
    size = F.floor(2 * F.log2(F.char_length(text) + 1)).cast("string")
    return F.concat_ws(" ", named, size, text.contains("\n").cast("string"), text.contains("?").cast("string"))


def fit_roles(turns: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Log-probabilities of observations, first roles and next roles, from turns with a known role."""
    known = turns.where(F.col("role").isin(ROLES)).select("conv_id", "turn", "role", observation(F.col("text")).alias("seen"))
    number = {r: i for i, r in enumerate(ROLES)}
    seen: dict[str, np.ndarray] = {}
    for r in known.groupBy("seen", "role").count().collect():         # a few hundred kinds of turn
        seen.setdefault(r["seen"], np.full(3, 0.5))[number[r["role"]]] += r["count"]
    total = sum(seen.values(), np.full(3, 1.0))
    one = known.groupBy("conv_id", "turn").agg(F.min("role").alias("role"))
    after = one.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    follows = np.ones((4, 3))                                         # the last row is the start
    for r in one.join(after, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect():
        follows[number.get(r["before"], 3), number[r["role"]]] += r["count"]
    follows = np.log(follows / follows.sum(axis=1, keepdims=True))
    return {k: np.log(v / total) for k, v in seen.items()}, follows[3], follows[:3]


def best_paths(evidence: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of the best path from each role at the first turn to each at the last, and the way back."""
    score = np.where(np.eye(3, dtype=bool), evidence[0], -np.inf)
    back = np.zeros((len(evidence), 3, 3), np.int8)
    for i in range(1, len(evidence)):
        steps = score[:, :, None] + follows[None]
        back[i] = steps.argmax(axis=1)
        score = steps.max(axis=1) + evidence[i]
    return score, back


def segments_of(table: pa.Table):
    """(conversation, segment, rows in order) of a group."""
    rows = table.to_pandas().sort_values("place")
    for key, part in rows.groupby(["conv", "segment"], sort=False):
        yield key, part


def score_segments(seen: dict[str, np.ndarray], follows: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        rows = [(conv, segment, best_paths(np.stack([seen.get(s, np.zeros(3)) for s in part["seen"]]), follows)[0].ravel().tolist())
                for (conv, segment), part in segments_of(table)]
        conv, segment, scores = zip(*rows)
        return pa.table({"conv": conv, "segment": segment, "scores": pa.array(scores, pa.list_(pa.float64()))})
    return run


def join_segments(first: np.ndarray, follows: np.ndarray):
    """Roles at both ends of each segment on the conversation's best path."""
    def run(table: pa.Table) -> pa.Table:
        out = []
        for conv, part in table.to_pandas().sort_values(["conv", "segment"]).groupby("conv", sort=False):
            matrices = [np.array(s).reshape(3, 3) for s in part["scores"]]
            reach, ways = first, []
            for matrix in matrices:
                steps = reach[:, None] + matrix            # role at the segment's start, at its end
                ways.append((steps.argmax(axis=0), (steps.max(axis=0)[:, None] + follows).argmax(axis=0)))
                ends = steps.max(axis=0)
                reach = (ends[:, None] + follows).max(axis=0)
            end, spans = int(ends.argmax()), []
            for i in range(len(matrices) - 1, -1, -1):
                begin = int(ways[i][0][end])
                spans.append((begin, end))
                end = int(ways[i - 1][1][begin]) if i else 0
            out += [(conv, s, b, e) for s, (b, e) in zip(part["segment"], reversed(spans))]
        return pa.table(dict(zip(("conv", "segment", "begin", "end"), zip(*out))))
    return run


def read_roles(seen: dict[str, np.ndarray], follows: np.ndarray, schema: pa.Schema):
    def run(turns: pa.Table, ends: pa.Table) -> pa.Table:
        if not turns.num_rows:
            return schema.empty_table()
        end_of = {(r["conv"], r["segment"]): (r["begin"], r["end"]) for r in ends.select(["conv", "segment", "begin", "end"]).to_pylist()}
        out = []
        for key, part in segments_of(turns):
            begin, role = end_of[key]
            back = best_paths(np.stack([seen.get(s, np.zeros(3)) for s in part["seen"]]), follows)[1]
            roles = [role]
            for i in range(len(part) - 1, 0, -1):
                roles.append(role := int(back[i][begin][role]))
            out.append(pa.Table.from_pandas(part.assign(role=[ROLES[r] for r in reversed(roles)])[schema.names], schema, preserve_index=False))
        return pa.concat_tables(out)
    return run


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with what the model sees of them, and ``place``: their order by conversation, turn and text.

    Places have gaps between the ranges that are sorted apart.
    """
    # A text code tells a missing id from any number. Equal rows differ by ``row``, so they fill several ranges.
    own = turns.select("conv_id", "turn", "text", observation(F.col("text")).alias("seen"),
                       F.coalesce(F.col("conv_id").cast("string"), F.lit("-")).alias("conv"), F.monotonically_increasing_id().alias("row"))
    order = ["conv", "turn", "text", "row"]
    ranges = own.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    return stored(ranges.withColumn("place", F.monotonically_increasing_id()), "ordered_turns")


def format_chats(turns: DataFrame, known: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, recovered role and the canonical ``rendered`` turn.

    ``known`` has turns with their true role, to learn from; ``turns`` needs
    conv_id, turn and text only.
    """
    seen, first, follows = fit_roles(known)
    groups = max(1, turns.count() // GROUP_ROWS)
    own = in_order(turns).withColumn("segment", F.floor(F.col("place") / SEGMENT))
    own = own.withColumn("group", F.pmod(F.xxhash64("conv", "segment"), F.lit(groups)))
    paths = own.select("group", "conv", "segment", "place", "seen").groupBy("group").applyInArrow(score_segments(seen, follows), "conv string, segment long, scores array<double>")
    by_chat = paths.withColumn("group", F.pmod(F.xxhash64("conv"), F.lit(groups)))
    ends = stored(by_chat.groupBy("group").applyInArrow(join_segments(first, follows), "conv string, segment long, begin long, end long"), "chat_segments")
    ends = ends.withColumn("group", F.pmod(F.xxhash64("conv", "segment"), F.lit(groups)))
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    roles = own.groupBy("group").cogroup(ends.groupBy("group")).applyInArrow(
        read_roles(seen, follows, schema), "conv_id long, turn long, role string, text string")
    spoken = F.coalesce(F.col("text"), F.lit(""))
    for role in ROLES:
        spoken = F.regexp_replace(spoken, marker(role), "")
    return roles.select("conv_id", "turn", "role", F.concat(F.lit("<|"), "role", F.lit("|>\n"), F.trim(spoken), F.lit("\n<|end|>\n")).alias("rendered"))
