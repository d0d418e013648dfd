"""Speaker roles and turns of plain transcripts, by a hidden Markov model.

A state is a role and whether a line begins a turn or goes on with it. What is seen of
a line is its speaker marker, its length and whether it asks. The model is counted from
labelled lines; the Viterbi path gives each line its state.

Transcripts of any length are cut into segments. Each segment is summed up by the best
score between any state before it and any state at its end; these sums are chained per
transcript, and each segment then finds its path between its two end states.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.cells import compare_cells
from tallyframe.llm.components import saved

ROLES = ["system", "user", "assistant"]
STATES = 2 * len(ROLES)  # state 2 * role begins a turn, the next one goes on
#: Words before a colon at the start of a line, by the role that they suggest.
MARKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|client|question|q|me",
    "assistant": "assistant|ai|bot|agent|answer|a|support",
}
MARKER = rf"^\s*[\[<*#]*\s*(?i:{'|'.join(MARKERS.values())})\s*[\]>*]*\s*:\s*"
SEEN = 4 * 3 * 2
SEGMENT = 4096
#: Labelled lines that the model is counted from, at most.
SAMPLE = 50_000
#: Lines that count beforehand for what is expected of a state: its own marker, and else what all lines show.
EXPECTED = 5.0


def marked_role(line: Column) -> Column:
    """1 to 3 for the role that a line's speaker marker suggests, 0 without one."""
    marker = F.lower(F.regexp_extract(line, MARKER.replace("(?i:", "((?i:").replace(r")\s*[\]>*]*\s*:", r"))\s*[\]>*]*\s*:"), 1))
    role = F.lit(0)
    for i, role_name in enumerate(ROLES):
        role = F.when(marker.rlike(f"^(?:{MARKERS[role_name]})$"), i + 1).otherwise(role)
    return role


def seen(line: Column) -> Column:
    """What the model sees of a line, a number below SEEN."""
    length = F.when(F.length(line) < 60, 0).when(F.length(line) < 240, 1).otherwise(2)
    return (marked_role(line) * 6 + length * 2 + F.when(line.rlike(r"\?\s*$"), 1).otherwise(0)).cast("int")


@dataclass(frozen=True)
class Model:
    """Logarithms of the chances of a first state, of a state after another, and of what is seen."""

    first: np.ndarray
    after: np.ndarray
    shows: np.ndarray


def _usual(state: np.ndarray, part: np.ndarray, n: int) -> np.ndarray:
    """How often each state shows each of ``n`` values; states with few lines lean on all lines."""
    all_lines = np.bincount(part, minlength=n) + 1.0
    counts = np.tile(EXPECTED * all_lines / all_lines.sum(), (STATES, 1))
    np.add.at(counts, (state, part), 1)
    return counts


def learn_model(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Counts a model from lines (transcript, position, text, role, begins).

    Uses the ``sample`` lines whose transcripts have the smallest hashes. Lines with
    other roles or nulls are left out; every chance keeps a small part for what the
    lines don't show, so an empty table gives an even model but for speaker markers.
    Marker, length and question are counted apart and taken as independent, so that a
    combination never met before still speaks for the role that each of its parts does.
    """
    rows = (labelled.where(F.col("role").isin(ROLES) & F.col("text").isNotNull() & F.col("begins").isNotNull())
            .select(F.xxhash64("transcript").alias("order"), "position", "role", "begins", seen(F.col("text")).alias("seen"))
            .orderBy("order", "position").limit(sample).toPandas())
    first, after = np.full(STATES, 0.1), np.full((STATES, STATES), 0.1)
    # a role's own marker begins its turns, and none stands in their other lines, however rare the role
    markers = np.full((STATES, 4), 0.01)
    markers[np.arange(STATES), [1, 0, 2, 0, 3, 0]] += EXPECTED
    state = rows["role"].map(ROLES.index).to_numpy(int) * 2 + ~rows["begins"].to_numpy(bool)
    same = rows["order"].to_numpy()[1:] == rows["order"].to_numpy()[:-1]
    np.add.at(first, state[np.concatenate([[True], ~same])[: len(state)]], 1)
    np.add.at(after, (state[:-1][same], state[1:][same]), 1)
    code = rows["seen"].to_numpy(int)
    np.add.at(markers, (state, code // 6), 1)
    lengths, asks = (_usual(state, part, n) for part, n in ((code // 2 % 3, 3), (code % 2, 2)))
    first, after, markers, lengths, asks = (np.log(x / x.sum(-1, keepdims=True)) for x in (first, after, markers, lengths, asks))
    shows = markers[:, :, None, None] + lengths[:, None, :, None] + asks[:, None, None, :]
    return Model(first, after, shows.reshape(STATES, SEEN))


def _sums(rows: pa.Table, model: Model) -> pa.RecordBatch:
    """Best scores of a segment from each state before it (the last row: from the start) to each state at its end."""
    codes = rows["seen"].to_numpy()
    best = np.vstack([model.after, model.first]) + model.shows[:, codes[0]]
    for code in codes[1:]:
        best = (best[:, :, None] + model.after).max(1) + model.shows[:, code]
    return pa.RecordBatch.from_arrays([rows["transcript"].chunk(0)[:1], rows["segment"].chunk(0)[:1], pa.array([best.ravel().tolist()])],
                                      ["transcript", "segment", "best"])


def _ends(rows: pa.Table) -> pa.RecordBatch:
    """The states before and at the end of each segment of a transcript on its best path."""
    sums = np.array(rows["best"].to_pylist()).reshape(-1, STATES + 1, STATES)
    score, back = sums[0, -1], []
    for best in sums[1:]:
        through = score[:, None] + best[:-1]
        back.append(through.argmax(0))
        score = through.max(0)
    ends = [int(score.argmax())]
    for came in reversed(back):
        ends.append(int(came[ends[-1]]))
    ends = ends[::-1]
    return pa.RecordBatch.from_arrays(
        [rows["transcript"].combine_chunks(), rows["segment"].combine_chunks(), pa.array([STATES, *ends[:-1]], pa.int32()), pa.array(ends, pa.int32())],
        ["transcript", "segment", "before", "last"])


def _path(rows: pa.Table, model: Model) -> pa.RecordBatch:
    """The state of each line of a segment between its end states."""
    codes = rows["seen"].to_numpy()
    score = np.vstack([model.after, model.first])[rows["before"][0].as_py()] + model.shows[:, codes[0]]
    back = np.zeros((len(codes), STATES), np.int64)
    for i, code in enumerate(codes[1:], 1):
        through = score[:, None] + model.after
        back[i] = through.argmax(0)
        score = through.max(0) + model.shows[:, code]
    states = np.zeros(len(codes), np.int32)
    states[-1] = rows["last"][0].as_py()
    for i in range(len(codes) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    begins = states % 2 == 0
    return pa.RecordBatch.from_arrays(
        [*[rows[c].combine_chunks() for c in ("transcript", "segment", "position", "text")],
         pa.array([ROLES[x // 2] for x in states.tolist()]), pa.array(np.cumsum(begins), pa.int64())],
        ["transcript", "segment", "position", "text", "role", "turns"])


def parse_transcripts(lines: DataFrame, model: Model) -> DataFrame:
    """Turns of the transcripts in ``lines`` (transcript, position, text), roles recovered.

    One row per turn: ``transcript``, ``turn`` (from 0), ``role``, ``text`` without the
    marker of that role, and ``rendered``, the turn in the form
    ``<|im_start|>role``, text, ``<|im_end|>``; turns in order make up the conversation.

    Lines of one position are ordered by text. Null texts count as empty lines; lines
    with a null transcript or position belong nowhere and are left out. An empty table
    gives no rows; other columns are not read.
    """
    kind = lines.schema["transcript"].dataType.simpleString()
    parts = (lines.where("transcript is not null and position is not null")
             .select("transcript", F.col("position").cast("long").alias("position"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("segment", F.floor(F.col("position") / SEGMENT)).withColumn("seen", seen(F.col("text")))
             .withColumn("cell", F.concat_ws("|", "segment", F.col("transcript").cast("string"))))
    sums = compare_cells(parts.select("cell", "transcript", "segment", "position", "text", "seen"), lambda rows: _sums(rows, model),
                         f"transcript {kind}, segment long, best array<double>", "position", "text")
    ends = compare_cells(sums.withColumn("cell", F.col("transcript").cast("string")), _ends,
                         f"transcript {kind}, segment long, before int, last int", "segment")
    path = saved(compare_cells(parts.join(ends, ["transcript", "segment"]), lambda rows: _path(rows, model),
                               f"transcript {kind}, segment long, position long, text string, role string, turns long", "position", "text"))

    counts = path.groupBy("transcript", "segment").agg(F.max("turns").alias("n"))
    earlier = counts.select("transcript", "segment", (F.sum("n").over(
        Window.partitionBy("transcript").orderBy("segment")) - F.col("n")).alias("earlier"))
    turns = (path.join(earlier, ["transcript", "segment"])
             .groupBy("transcript", F.greatest(F.col("earlier") + F.col("turns") - 1, F.lit(0)).alias("turn"))
             .agg(F.array_sort(F.collect_list(F.struct("position", "text", "role"))).alias("lines")))
    text, role = F.array_join(F.col("lines.text"), "\n"), F.col("lines")[0]["role"]
    # a marker of another role is part of the text
    spoken = F.get(F.array(*map(F.lit, ROLES)), marked_role(F.col("lines")[0]["text"]) - 1) == role
    text = F.when(spoken, F.regexp_replace(text, MARKER, "")).otherwise(text)
    return turns.select("transcript", "turn", role.alias("role"), text.alias("text")).withColumn(
        "rendered", F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n")))
