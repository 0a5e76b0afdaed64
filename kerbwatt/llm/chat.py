"""Format conversations as training windows that fit a token budget.

A window holds the conversation's system turn, some repeated history, and as many new turns as fit
in the budget. The loss mask covers only new assistant turns, so each is trained on once. To handle
skew, very long conversations are first split into sections using distributed prefix sums of their
token counts. Sections are windowed independently and streamed, so even a conversation that
dominates the table is neither confined to one task nor held in memory. Turn numbers are used only
for ordering.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatt.llm import chat_template
from kerbwatt.llm.tasks import batch_builder, sanitize_utf8
from kerbwatt.operators.joins import lookup, broadcast_if_small
from kerbwatt.operators.ordering import with_running_totals
from kerbwatt.runtime import materialize

WINDOW_SCHEMA = (
    "conv_id long, section long, window int, text string, n_tokens long, n_repeated int, "
    "n_new int, loss_spans array<struct<start long, end long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)

# Values of the ``part`` column, in the order rows are processed within a section.
_SYSTEM, _HISTORY, _NEW = range(3)
_ROWS_PER_BATCH = 256
_LAST_TURN = 2**63 - 1

# ``said`` holds the escaped text; ``original`` holds the raw text only when the two differ.
_TEXT = "coalesce(original, said)"


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for training windows.

    A window holds at most ``tokens`` tokens, including up to ``history_tokens`` for the previous
    ``history_turns`` turns. A new window also starts every ``section_tokens`` tokens of a
    conversation. With the defaults, that underfills at most one window in five hundred.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_tokens: int = 1 << 20


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    part: int
    role: str
    rendered: str
    tokens: int


class _Window:
    """Accumulates the turns of one window; ``totals`` holds the running token counts."""

    def __init__(
        self,
        system: list[_Turn],
        history: deque[_Turn],
        first_turn: _Turn,
        budget: WindowBudget,
    ):
        required_tokens = 1 + sum(turn.tokens for turn in system) + first_turn.tokens
        history_budget = min(budget.history_tokens, budget.tokens - required_tokens)
        history_totals = accumulate(turn.tokens for turn in reversed(history))
        n_dropped = sum(total > history_budget for total in history_totals)
        self.turns = [*system, *islice(history, n_dropped, None), first_turn]
        self.n_repeated = len(self.turns) - 1
        self.totals = list(accumulate((turn.tokens for turn in self.turns), initial=1))

    def add(self, turn: _Turn) -> None:
        self.turns.append(turn)
        self.totals.append(self.totals[-1] + turn.tokens)

    def row(self, window_index: int) -> dict:
        segments = [chat_template.BEGIN, *(turn.rendered for turn in self.turns)]
        offsets = list(accumulate(map(len, segments)))
        prefix_len, suffix_len = map(len, chat_template.MARKERS["assistant"])
        return {
            "conv_id": self.turns[-1].conv_id,
            "section": self.turns[-1].section,
            "window": window_index,
            "text": "".join(segments),
            "n_tokens": self.totals[-1],
            "n_repeated": self.n_repeated,
            "n_new": len(self.turns) - self.n_repeated,
            "loss_spans": [
                (offsets[index] + prefix_len, offsets[index + 1] - suffix_len)
                for index, turn in enumerate(self.turns)
                if index >= self.n_repeated and turn.role == "assistant"
            ],
        }


def _build_windows(turns: Iterable[_Turn], budget: WindowBudget) -> Iterator[_Window]:
    system = []
    history = deque(maxlen=budget.history_turns)
    window = None
    for index, turn in enumerate(turns):
        if turn.part == _NEW:
            if window and window.totals[-1] + turn.tokens <= budget.tokens:
                window.add(turn)
            else:
                yield from filter(None, [window])
                window = _Window(system, history, turn, budget)
        if index == 0 and turn.role == "system":
            system = [turn]
        elif turn.part != _SYSTEM:
            history.append(turn)
    yield window


def _stream_rows(
    rows: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition, streaming tuples in and dictionaries out."""
    build_batch = batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tuples = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for results in batched(transform(tuples), _ROWS_PER_BATCH):
            yield build_batch(
                {name: [result[name] for result in results] for name in results[0]}
            )

    return rows.mapInArrow(process_partition, schema)


def _assign_sections(turns: DataFrame, section_tokens: int) -> DataFrame:
    """Add ``section``: a turn's token offset in its conversation, divided by ``section_tokens``.

    The sort key uses only a prefix of the text, so turns that also tie on it share a section.
    """
    keys = ["conv_id", "turn", "role", "start"]
    keyed_turns = turns.withColumn("start", F.expr(f"left({_TEXT}, 64)"))
    token_counts = materialize(
        keyed_turns.groupBy(*keys).agg(F.sum("tokens").alias("step"))
    )
    token_counts = with_running_totals(token_counts, keys, {"reached": "step"})
    conv_offsets = token_counts.groupBy("conv_id").agg(
        F.expr("min(reached - step) AS origin")
    )
    sections = lookup(
        token_counts, conv_offsets, ["conv_id"], match_nulls=True
    ).selectExpr(*keys, f"(reached - step - origin) div {section_tokens} AS section")
    return materialize(
        lookup(keyed_turns, sections, keys, match_nulls=True).drop("start")
    )


def _with_context(turns: DataFrame, history_turns: int) -> DataFrame:
    """Copy the conversation's first turn and recent history into each section after the first."""
    conv_window = Window.partitionBy("conv_id").orderBy("section")
    sections = turns.select("conv_id", "section").distinct()
    sections = sections.withColumns(
        {
            "next": F.lead("section").over(conv_window),
            "opens": F.row_number().over(conv_window) == 1,
        }
    )
    non_final_sections = materialize(sections.filter("next IS NOT NULL"))
    rows = lookup(
        turns, non_final_sections, ["conv_id", "section"], "inner", match_nulls=True
    )
    section_window = Window.partitionBy("conv_id", "section")
    row_num = F.row_number().over(section_window.orderBy("turn", "role", F.expr(_TEXT)))
    rows = rows.withColumns(
        {
            "opens": F.col("opens") & (row_num == 1),
            "after": F.count("*").over(section_window) - row_num,
        }
    )
    history = rows.filter(
        f"after < {history_turns} AND NOT (opens AND role = 'system')"
    )
    history = history.withColumns({"section": F.col("next"), "part": F.lit(_HISTORY)})
    first_turns = rows.filter("opens").select(*turns.columns).drop("section", "part")
    next_sections = non_final_sections.selectExpr(
        "conv_id", "next AS section", f"{_SYSTEM} AS part"
    )
    system_turns = lookup(
        next_sections, first_turns, ["conv_id"], "inner", match_nulls=True
    )
    return turns.unionByName(history.select(*turns.columns)).unionByName(system_turns)


def format_conversations(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Build ``WINDOW_SCHEMA`` rows from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation's windows are ordered by ``section`` and ``window``. Each has ``n_repeated``
    context turns followed by ``n_new`` new turns. ``loss_spans`` (zero-based, end-exclusive
    character offsets) cover the text of the new assistant turns. ``count_tokens`` is applied to
    each turn including its markers. The system turn is the first turn, if it has that role.

    Turns are never truncated: one that exceeds the budget gets its own window, whose ``n_tokens``
    shows the excess. Null text or role is treated as empty, null turn numbers sort last, and null
    ids form one conversation. Ties on turn number are broken by role and then text. Duplicate rows
    are kept, other columns are ignored, and empty input produces no windows.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN))
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        turn_number.alias("turn"),
        *(
            F.coalesce(sanitize_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    rendered = chat_template.render_turn(F.col("role"), F.col("said"))
    turns = turns.withColumns(
        {
            "said": chat_template.escape_control_strings(F.col("text")),
            "part": F.lit(_NEW),
        }
    )
    turns = turns.withColumns(
        {"original": F.nullif("text", "said"), "tokens": count_tokens(rendered)}
    )
    turns = materialize(turns.drop("text"))

    lengths = turns.groupBy("conv_id").agg(F.sum("tokens").alias("length"))
    skewed_ids = broadcast_if_small(
        lengths.filter(F.col("length") > budget.section_tokens).select("conv_id")
    )
    sectioned = turns.withColumn("section", F.lit(0).cast("long"))
    if not skewed_ids.isEmpty():
        skewed = lookup(turns, skewed_ids, ["conv_id"], "left_semi", match_nulls=True)
        skewed = _with_context(
            _assign_sections(skewed, budget.section_tokens), budget.history_turns
        )
        sectioned = lookup(
            sectioned, skewed_ids, ["conv_id"], "left_anti", match_nulls=True
        ).unionByName(skewed)
    turns = (
        sectioned.repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", "part", "turn", "role", F.expr(_TEXT)
        )
        .withColumn("rendered", rendered)
    )

    def build_window_rows(rows: Iterator[tuple]) -> Iterator[dict]:
        for _, section_turns in groupby(
            map(_Turn._make, rows), attrgetter("conv_id", "section")
        ):
            for window_index, window in enumerate(
                _build_windows(section_turns, budget)
            ):
                yield window.row(window_index)

    return _stream_rows(turns.select(*_Turn._fields), build_window_rows, WINDOW_SCHEMA)


def _compute_digests(rows: Iterator[tuple]) -> Iterator[dict]:
    for conv_id, windows in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
        )
        for _, text, n_repeated, spans in windows:
            counts["n_windows"] += 1
            counts["formatted_chars"] += len(text)
            for role, content in islice(
                chat_template.parse_window(text), n_repeated, None
            ):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in spans:
                target = chat_template.unescape(text[span["start"] : span["end"]])
                counts["loss_chars"] += len(target)
                loss_hash.update(target.encode())
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation's turns and training targets.

    ``turns_sha256`` hashes the role and text of each new turn, each followed by a line feed.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. SHA-256 cannot
    be parallelised, so each conversation is streamed through one task, in constant memory.
    """
    sorted_df = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    digest_input = sorted_df.select("conv_id", "text", "n_repeated", "loss_spans")
    return _stream_rows(digest_input, _compute_digests, _DIGEST_SCHEMA)
