"""Format conversations for training and locate the spans used to compute the loss."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookhouse.llm.batches import Batches
from bookhouse.llm.chat_templates import (
    ASSISTANT,
    Message,
    Template,
    marked_turns,
    parse_marked_turns,
    render,
    unescape,
)
from bookhouse.llm.texts import sanitized_text
from bookhouse.operators.ordered_groups import OrderedGroups

_FORMATTED_SCHEMA = """conv_id bigint, part bigint, is_full boolean, text string,
    turns array<struct<role string, start bigint, end bigint, text_start bigint, text_end bigint>>,
    rewrites_history boolean, loss_spans array<struct<start bigint, end bigint>>"""
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, rewrites_history boolean"""
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    max_turns: int = 64,
    concatenates: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a black-box ``template``.

    Returns ``conv_id``, ``part``, ``text``, the offsets in ``turns``, ``rewrites_history``, and
    ``loss_spans``, which cover each assistant message's text and exclude the markup.

    A conversation is rendered in full as part 0, since a template may depend on any of its turns.
    The exception is a template that only ``concatenates`` independently rendered turns, which is
    assumed for :func:`marked_turns`. Conversations are then split into parts so that no task has
    to collect a very large one, and ``is_full`` marks parts with ``max_turns`` turns. The parts'
    texts concatenate to the full rendering, and span offsets are relative to each part.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and then
    text, and duplicate rows are kept. Rows with a null id form one conversation. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    role = coalesce("role", lit("")).alias("role")
    messages = turns.select(
        col("conv_id").cast("bigint"), "turn", role, sanitized_text().alias("text")
    )
    ordered_turns = OrderedGroups.of(
        messages, ["conv_id"], [asc_nulls_last("turn"), "role", "text"]
    )
    is_splittable = lit(concatenates or template is marked_turns)
    part_index = when(is_splittable, floor((col("place") - 1) / max_turns)).otherwise(0)
    parts = (
        ordered_turns.with_row_number("place")
        .rows()
        .groupBy("conv_id", part_index.alias("part"))
        .agg(
            sort_array(collect_list(struct("place", "role", "text"))).alias("messages")
        )
        .withColumn("is_full", is_splittable & (size("messages") == max_turns))
    )
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_parts(batches: Batches) -> Batches:
        return _rows_to_batches(
            (_render_part(template, part) for part in _batches_to_rows(batches)), schema
        )

    return parts.mapInArrow(render_parts, _FORMATTED_SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse :func:`marked_turns` output into one row of sizes and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text in the loss spans. Both can be checked against the source rows.
    SHA-256 is sequential, so a multi-part conversation streams through one task, a few parts at a
    time. Single-part conversations are hashed before the shuffle.
    """
    parts = formatted.drop("turns")
    partial_schema = StructType(list(parts.schema)).add(
        "digest", StructType.fromDDL(_DIGEST_SCHEMA)
    )
    partial_arrow_schema, digest_arrow_schema = map(
        to_arrow_schema, (partial_schema, StructType.fromDDL(_DIGEST_SCHEMA))
    )

    def digest_single_parts(batches: Batches) -> Batches:
        return _rows_to_batches(
            map(_digest_if_single_part, _batches_to_rows(batches)), partial_arrow_schema
        )

    def digest_remaining_parts(batches: Batches) -> Batches:
        conversations = groupby(
            _batches_to_rows(batches), itemgetter("conv_id", "digest")
        )
        digests = (
            digest or _digest(conv_id, group)
            for (conv_id, digest), group in conversations
        )
        return _rows_to_batches(digests, digest_arrow_schema)

    return (
        parts.mapInArrow(digest_single_parts, partial_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_remaining_parts, _DIGEST_SCHEMA)
    )


def _render_part(template: Template, part: dict) -> dict:
    rendering = render(
        template, [Message(row["role"], row["text"]) for row in part["messages"]]
    )
    loss_spans = [
        (turn.text_start, turn.text_end)
        for turn in rendering.turns
        if turn.role == ASSISTANT
    ]
    return part | rendering._asdict() | {"loss_spans": loss_spans}


def _digest_if_single_part(part: dict) -> dict:
    if part["part"] or part["is_full"]:
        return part
    return {"conv_id": part["conv_id"], "digest": _digest(part["conv_id"], [part])}


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        messages = parse_marked_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(messages)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewrites_history"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _batches_to_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)
