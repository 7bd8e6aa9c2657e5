"""Chat formatting by prefix-target expansion: each assistant turn becomes a separate training example.

An example is the conversation up to and including one reply, and the loss mask covers only that reply's text.
Output size is therefore quadratic in conversation length. Very long examples are split across several rows, so
no row or task has to hold an entire long conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm.arrays import Batches
from lotwise.llm.frames import clean_text_column
from lotwise.plans.ordered import OrderedGroups, running_max, running_sum

_MAX_TURN = 2**63 - 1
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_examples": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``turn_start``, the role, ``role_end``, a newline, the text, ``turn_end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    delimiter or ``reserved`` string. This prevents a text from injecting a turn and is fully reversible.
    """

    turn_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never occur in escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the backslashes and control strings in ``text``."""
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one ``(role, text)`` pair per turn."""
        turn_start, role_end, turn_end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turns = re.findall(
            f"{turn_start}(.*?){role_end}\n(.*?){turn_end}\n", formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def build_prefix_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    row_chars: int = 1 << 20,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per ``assistant`` turn.

    Returns ``conv_id``, ``example`` (zero-based), ``offset``, ``text``, ``loss_start``, ``loss_end`` and ``is_last``
    (true for the conversation's longest example). The loss mask covers the code points of ``text`` in
    ``[loss_start, loss_end)``. An example longer than ``row_chars`` is split into rows at turn boundaries, and
    ``offset`` is each row's start position within the example. With ``keep_unanswered``, turns after the last reply
    produce one extra example with an empty mask, so that every turn appears in the output.

    A null role or text is treated as empty, null turns sort last, and null ids form one conversation. Ties on turn
    are broken by role and text, and duplicate rows are kept as repeated turns. Texts are never split or truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        clean_text_column("role"),
        clean_text_column("text"),
    )
    slices = OrderedGroups.measure(turns, "conv_id", ["turn"])
    groups = replace(slices, order=("turn", "role", "text"))

    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(f"{template.role_end}\n"),
    )
    footer = f"{template.turn_end}\n"
    is_reply = F.col("role") == "assistant"
    partitioned = slices.with_slice(turns).repartition(*groups.partition)
    formatted = partitioned.withColumn(
        "piece", F.concat(header, template.escape(F.col("text")), F.lit(footer))
    )
    with_offsets = groups.scan(
        formatted,
        at=running_sum(F.length("piece"), inclusive=False),
        example=running_sum(is_reply.cast("int"), inclusive=False),
    ).fillna(0, ["at", "example"])
    ends_example = is_reply | F.lit(keep_unanswered)
    with_offsets = groups.scan(
        with_offsets,
        backward=True,
        last=running_max(F.when(ends_example, F.col("example"))),
    )

    end_offset = F.col("at") + F.length("piece")
    reply_span = F.struct(
        (F.col("at") + F.length(header)).alias("start"),
        (end_offset - len(footer)).alias("stop"),
    )
    chunks = (
        with_offsets.where(F.col("last").isNotNull())
        .groupBy("conv_id", F.floor(F.col("at") / row_chars))
        .agg(
            F.min("at").alias("offset"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("at", "piece")))["piece"], ""
            ).alias("text"),
            F.sort_array(F.collect_list(F.when(is_reply, reply_span))).alias("replies"),
            F.min("example").alias("first"),
            F.max("last").alias("last"),
        )
    )

    # A chunk is the final row of each example whose reply it contains. Later examples include it in full as context.
    target = F.get("replies", (F.col("example") - F.col("first")).cast("int"))
    loss_start, loss_end = (
        target[bound] - F.col("offset") for bound in ("start", "stop")
    )
    return chunks.withColumn("example", F.explode(F.sequence("first", "last"))).select(
        "conv_id",
        "example",
        "offset",
        F.coalesce(F.left("text", (loss_end + len(footer)).cast("int")), "text").alias(
            "text"
        ),
        F.coalesce(loss_start, F.lit(0)).alias("loss_start"),
        F.coalesce(loss_end, F.lit(0)).alias("loss_end"),
        (F.col("example") == F.col("last")).alias("is_last"),
    )


def compute_control_totals(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation control totals from the examples alone, to verify that formatting was lossless.

    ``n_turns`` and ``turns_sha256`` cover the turns of the last example, each serialized as role, newline, text and
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in all loss masks, in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples. SHA-256 is sequential, so one copy of each
    conversation is streamed row by row through a single task.
    """
    loss_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    digest_input = examples.select(
        "conv_id",
        "example",
        "offset",
        F.length("text").alias("chars"),
        loss_text.alias("masked"),
        F.when(F.col("is_last"), F.col("text")).otherwise("").alias("turns"),
    )
    ordered = digest_input.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example", "offset"
    )
    return ordered.mapInArrow(
        partial(_digest_conversations, template=template),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _digest_conversations(batches: Batches, template: ChatTemplate) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group, template)
        for conv_id, group in groupby(rows, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _digest_conversation(
    conv_id: int | None, rows: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_examples = 0
    for row in rows:
        for role, text in template.parse(row["turns"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(row["masked"])
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + row["chars"]
        n_examples = row["example"] + 1
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_examples,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
