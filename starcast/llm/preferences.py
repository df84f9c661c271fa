"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of each
form its completion, in which only the assistant's text and end markers contribute to the loss.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from starcast.llm.ragged import Ragged
from starcast.llm.text import make_text_udf, whole_text
from starcast.llm.tokens import broadcast_encoder
from starcast.plans.joins import broadcast_if_small, lookup, skew_join
from starcast.storage.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as opening, role, after_role, text and closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def trained_spans(self, turns: Column) -> Column:
        """Return the start and end offsets, in code points, of each `trained_role` body in the rendered turns."""

        def append_span(spans: Column, turn: Column) -> Column:
            start = coalesce(try_element_at(spans, lit(-1))["end"], lit(0)) + length(
                self._header(turn)
            )
            end = start + length(self._body(turn))
            is_trained = turn["role"] == self.trained_role
            return array_append(
                spans,
                struct(
                    start.alias("start"), end.alias("end"), is_trained.alias("trained")
                ),
            )

        body_spans = aggregate(
            turns,
            array().cast("array<struct<start: int, end: int, trained: boolean>>"),
            append_span,
        )
        return transform(
            F.filter(body_spans, lambda span: span["trained"]),
            lambda span: span.dropFields("trained"),
        )

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1024
) -> DataFrame:
    """Build prompts and paired completions from rows of pair_id, side (one of SIDES), turn, role and text.

    Output columns are pair_id, page, differs, prompt_turns, prompt, and for each side its completion and
    `<side>_spans`, the spans to train on. To bound row size, each pair is split into one row per
    `page_turns` turn numbers; read these rows in page order.

    Identical conversations go entirely into the prompt, and `differs` is false. If one side is missing or
    is a prefix of the other, its completion is empty. Duplicate rows count once. Null turn numbers sort
    first, and ties are broken by role and text. A null role becomes "unknown", a null pair_id is treated
    like any other key, and rows with an unrecognized side are ignored.
    """
    page = expr(f"greatest(turn, 0) DIV {page_turns}")
    turns = turns.filter(col("side").isin(*SIDES)).withColumn("page", page)
    # Only multi-page pairs need a cross-page lookup to find where the conversations diverge.
    multi_page_ids = materialize(turns.filter("page > 0").select("pair_id").distinct())
    n_multi_page = multi_page_ids.count()
    multi_page_rows = _paginate_turns(
        skew_join(
            turns,
            broadcast_if_small(multi_page_ids, n_multi_page),
            "pair_id",
            "left_semi",
        )
    )
    fork_pages = (
        multi_page_rows.filter("fork > 0")
        .groupBy("pair_id")
        .agg(F.min("page").alias("fork_page"))
    )
    pages = lookup(
        _paginate_turns(turns), broadcast_if_small(fork_pages, n_multi_page), "pair_id"
    )
    prefix_length = expr(
        "CASE WHEN page > fork_page THEN 0 WHEN page = fork_page THEN fork - 1 ELSE size(chosen) END"
    )
    completions = {side: F.slice(side, prefix_length + 1, size(side)) for side in SIDES}
    return pages.withColumn(
        "fork_page", expr("ifnull(fork_page, if(fork > 0, page, null))")
    ).select(
        "pair_id",
        "page",
        col("fork_page").isNotNull().alias("differs"),
        prefix_length.alias("prompt_turns"),
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(
            template.trained_spans(completions[side]).alias(f"{side}_spans")
            for side in SIDES
        ),
    )


def _paginate_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's ordered turns per page, with `fork` as the 1-based index of the first difference, or 0.

    The sides share most turns, so each turn is collected once per page and only hashes are collected per side.
    """
    turn = struct(
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        whole_text().alias("text"),
    )
    hashes = (
        collect_set(when(col("side") == side, xxhash64(turn))).alias(side)
        for side in SIDES
    )
    pages = turns.groupBy("pair_id", "page").agg(
        sort_array(collect_set(turn)).alias("turns"), *hashes
    )

    def select_side_turns(side: str) -> Column:
        side_turns = F.filter("turns", lambda x: array_contains(side, xxhash64(x)))
        return transform(side_turns, lambda x: x.dropFields("turn")).alias(side)

    fork_position = expr(
        "int(array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false))"
    )
    return pages.select("pair_id", "page", *map(select_side_turns, SIDES)).withColumn(
        "fork", fork_position
    )


def tokenize_preferences(pairs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add prompt_ids, and for each side `<side>_ids` and a loss mask `<side>_mask` that is true for trained tokens.

    Trained and untrained segments are encoded separately, so no token crosses a mask boundary.
    """
    encoder = broadcast_encoder(tokenizer_file)

    def encode_with_mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        boundaries = [
            [0, *(offset for span in row for offset in span.values()), None]
            for row in spans.to_pylist()
        ]
        segments = [
            text[start:end]
            for text, offsets in zip(texts.to_pylist(), boundaries)
            for start, end in pairwise(offsets)
        ]
        segment_indices = Ragged.ranges(
            np.zeros(len(boundaries), np.int64),
            np.array([len(offsets) - 1 for offsets in boundaries], np.int64),
        )
        ids = encoder.value.encode(pa.array(segments, pa.string()))
        columns = ids.values.astype(np.int32), (segment_indices.values % 2 == 1).repeat(
            ids.lengths
        )
        list_arrays = [
            pa.ListArray.from_arrays(ids.bounds[segment_indices.bounds], values)
            for values in columns
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])

    encode_udf = make_text_udf(encode_with_mask, "ids array<int>, mask array<boolean>")
    spans = {"prompt": F.slice("chosen_spans", 1, 0)} | {
        side: col(f"{side}_spans") for side in SIDES
    }
    pairs = pairs.withColumns(
        {
            f"{part}_ids": encode_udf(part, trained_spans)
            for part, trained_spans in spans.items()
        }
    )
    masks = {f"{side}_mask": col(f"{side}_ids.mask") for side in SIDES}
    return pairs.withColumns(
        {f"{part}_ids": col(f"{part}_ids.ids") for part in spans} | masks
    )
