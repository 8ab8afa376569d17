"""Apply a chat template to a table of messages, grouped by conversation."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hireledger.functions.joins import join_null_safe
from hireledger.llm.chat.spans import render_with_spans
from hireledger.llm.chat.templates import INSTRUCT, Template, Turn
from hireledger.llm.documents import running_sum
from hireledger.llm.texts import prepare_workers
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.scratch import materialize

MAX_TURNS = 1024
MAX_BYTES = 16 * 2**20

_FORMATTED_SCHEMA = (
    "text string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "rewrites_history boolean, "
    "loss_mask array<struct<start: int, end: int>>"
)
_RENDER_BATCH_SIZE = 64


def format_conversations(
    messages: DataFrame,
    template: Template = INSTRUCT,
    trained_role: str = "assistant",
    max_turns: int = MAX_TURNS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as conversations, escaping control tokens.

    Returns `conv_id`, `part`, `is_whole`, the formatted `text`, `turns` (the span of each turn),
    `rewrites_history` (whether the template changed earlier output) and `loss_mask` (the spans of
    `trained_role` messages, excluding markup). Span offsets are relative to their row's text.

    If the template defines `render_more`, a large conversation is split into parts, numbered in
    ascending order from 0, to avoid collecting it in one task. Concatenating the parts in order
    gives the full rendering. A part has at most `max_turns` messages and at most `max_bytes` of
    text, excluding its last message. Messages are never split. Other templates may read or rewrite
    any earlier turn, so they receive the full conversation regardless of size.

    Messages are sorted by turn (nulls first), then role and text. Duplicates are preserved. A null
    role or text is treated as empty, and rows with a null id form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < max_turns <= max_bytes:
        raise ValueError("max_turns must be from 1 to max_bytes")
    prepare_workers(messages.sparkSession)
    order_by = ["turn", "role", "text"]
    messages = messages.select("conv_id", *order_by).fillna("", ["role", "text"])

    def format_parts(df: DataFrame, part_expr: str, is_whole: bool) -> DataFrame:
        grouped = df.groupBy("conv_id", expr(f"bigint({part_expr}) AS part"))
        aggregated = grouped.agg(
            sort_array(collect_list(struct(*order_by))).alias("turns")
        )
        rendered = aggregated.withColumn(
            "output", _render_column(template, trained_role)
        )
        return rendered.select(
            "conv_id", "part", lit(is_whole).alias("is_whole"), "output.*"
        )

    if template.render_more is None:
        return format_parts(messages, "0", is_whole=True)
    # A minimum weight per message lets one budget enforce both the byte and turn limits.
    min_weight = max_bytes // max_turns
    weight_expr = f"greatest(octet_length(text), {min_weight})"
    budget = min_weight * max_turns
    weights = messages.groupBy("conv_id").agg(expr(f"sum({weight_expr}) AS weight"))
    oversized_ids = materialize(weights.where(col("weight") > budget).select("conv_id"))
    if oversized_ids.isEmpty():
        return format_parts(messages, "0", is_whole=True)
    within_budget, oversized = (
        join_null_safe(messages, broadcast_if_small(oversized_ids), ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    with_offsets = running_sum(oversized, ["conv_id"], order_by, "before", weight_expr)
    formatted_parts = format_parts(with_offsets, f"before div {budget}", is_whole=False)
    return format_parts(within_budget, "0", is_whole=True).union(formatted_parts)


def _render_column(template: Template, trained_role: str) -> Column:
    return_type = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def render(rows: list[dict], part: int) -> tuple:
        turns = [
            Turn(template.escape(row["role"]), template.escape(row["text"]))
            for row in rows
        ]
        rendering = render_with_spans(
            template.render_more if part else template.render, turns
        )
        mask = [
            (t.text_start, t.text_end)
            for t in rendering.turns
            if t.role == trained_role
        ]
        return *rendering, mask

    def render_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, part_numbers in batches:
            for start in range(0, len(batch), _RENDER_BATCH_SIZE):
                conversations = batch.slice(start, _RENDER_BATCH_SIZE).to_pylist()
                parts = part_numbers.slice(start, _RENDER_BATCH_SIZE).to_pylist()
                yield pa.array(map(render, conversations, parts), arrow_type)

    return arrow_udf(render_batches, return_type)("turns", "part")
