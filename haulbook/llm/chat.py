"""Format conversations for fine-tuning, with a loss mask and round-trip validation."""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    lit,
)

from haulbook.llm.batches import map_partition_rows
from haulbook.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn
from haulbook.operators.joins import Lookup

TURNS_PER_BLOCK = 256
PART_CHARS = 1 << 20


def _render_parts(
    turns: Iterable[Turn],
    bos: str,
    template: ChatTemplate,
    loss_roles: Collection[str],
    limit: int,
) -> Iterator[dict]:
    """Render whole turns into parts of about `limit` characters, checking that each round-trips."""

    def build_part() -> dict:
        formatted = "".join(segments)
        if template.parse(formatted) != source_turns:
            raise ChatSyntaxError(
                "the formatted turns do not parse back to their source"
            )
        return {
            "formatted": formatted,
            "loss_spans": loss_spans,
            "n_escaped": n_escaped,
        }

    segments, length, source_turns, loss_spans, n_escaped = [bos], len(bos), [], [], 0
    for turn in turns:
        if source_turns and length >= limit:
            yield build_part()
            segments, length, source_turns, loss_spans, n_escaped = [], 0, [], [], 0
        prefix, text, suffix = template.render(turn)
        start = length + len(prefix)
        if turn.role in loss_roles:
            loss_spans.append({"start": start, "stop": start + len(text)})
        segments += prefix, text, suffix
        source_turns.append(turn)
        length, n_escaped = start + len(text) + len(suffix), n_escaped + (
            text != turn.text
        )
    yield build_part()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_block: int = TURNS_PER_BLOCK,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text.

    Returns `conv_id`, `block`, `part`, the `formatted` text, its `loss_spans` (start and stop code
    point offsets of each text from `loss_roles`) and `n_escaped`, the number of texts that needed
    escaping. A typical conversation produces one row. A longer one is partitioned into blocks of
    `turns_per_block` turn numbers and split at turn boundaries after `part_chars` characters.
    Concatenating its rows in block and part order gives the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows become duplicate turns. Rows with a null id form one
    conversation. Texts are never truncated or split. Extra columns are ignored, and empty input
    returns no rows.
    """
    block = call_function("div", col("turn"), lit(turns_per_block))
    with_block_df = turns_df.select(
        "conv_id",
        coalesce(block, lit(2**63 - 1)).alias("block"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in Turn._fields),
    )
    # Only multi-block conversations have continuation blocks, which omit the start marker.
    multi_block_df = (
        with_block_df.groupBy(array("conv_id").alias("key"))
        .agg(F.min("block"), F.max("block"), count("*"))
        .toDF("key", "first", "last", "rows")
        .filter(col("first") < col("last"))
    )
    sorted_df = (
        Lookup(multi_block_df, ["key"], uses=col("rows"))
        .join(with_block_df.withColumn("key", array("conv_id")), "left")
        .select(
            *with_block_df.columns, (col("block") > col("first")).alias("continues")
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", asc_nulls_last("turn"), *Turn._fields)
    )

    def render_partition(records: Iterator[dict]) -> Iterator[dict]:
        for key, group in groupby(records, itemgetter("conv_id", "block", "continues")):
            turns = (Turn(record["role"], record["text"]) for record in group)
            bos = "" if key[2] else template.start
            parts = _render_parts(turns, bos, template, loss_roles, part_chars)
            for part_index, part in enumerate(parts):
                yield {"conv_id": key[0], "block": key[1], "part": part_index, **part}

    schema = (
        f"conv_id {with_block_df.dtypes[0][1]}, block bigint, part int, formatted string, "
        "loss_spans array<struct<start: int, stop: int>>, n_escaped int"
    )
    return map_partition_rows(sorted_df, render_partition, schema)


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute checksums to reconcile with the source.

    Returns per `conv_id`: `n_turns`, `turns_sha256` (over each turn's role, newline, text and
    newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and
    `formatted_chars`. Hashing is sequential, so one task streams a conversation's parts in order.
    """

    def audit_partition(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(records, itemgetter("conv_id")):
            turns_sha = sha256()
            loss_sha = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["formatted"])
                for role, text in template.parse(part["formatted"]):
                    turns_sha.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    text = template.unescape(
                        part["formatted"][span["start"] : span["stop"]]
                    )
                    loss_sha.update(text.encode())
                    loss_chars += len(text)
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": turns_sha.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_sha.hexdigest(),
                "formatted_chars": formatted_chars,
            }

    schema = (
        f"conv_id {dict(chats_df.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    sorted_df = chats_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return map_partition_rows(sorted_df, audit_partition, schema)
