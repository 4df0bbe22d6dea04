"""Convert conversations into training examples for packing, with loss on responses only.

A conversation may be too large for one task, so it is never collected whole. Running totals give
each turn its offset within the conversation, in both tokens and loss tokens. An example ends
wherever either count reaches a multiple of its limit, so every example fits in a sequence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize_parquet
from forecourt.functions.clock import floor_div
from forecourt.functions.columns import holds
from forecourt.llm.packing import PackingLimits, concat_token_ids
from forecourt.llm.tokens import ID_BYTES, tokenize_into_segments
from forecourt.operators.ordering import add_running_totals


def _parts(segments: DataFrame, limits: PackingLimits) -> DataFrame:
    """Split turn segments at example boundaries. A segment crosses each limit at most once."""
    length = F.col("length")
    has_loss = F.col("loss") > 0
    token_start = F.col("length_upto") - length
    loss_start = F.col("loss_upto") - F.col("loss")
    token_split = F.pmod(-token_start, F.lit(limits.tokens))
    loss_split = F.when(has_loss, F.pmod(-loss_start, F.lit(limits.loss_tokens)))
    split_points = F.filter(
        F.array(F.lit(0), token_split, loss_split), lambda pos: pos < length
    )
    offset = F.col("at")
    part_length = F.coalesce(F.get("cuts", F.col("number") + 1), length) - offset
    loss_pos = loss_start + F.when(has_loss, offset).otherwise(0)
    example_id = floor_div(token_start + offset, limits.tokens) + floor_div(
        loss_pos, limits.loss_tokens
    )
    return (
        segments.withColumn("cuts", F.sort_array(F.array_distinct(split_points)))
        .select("*", F.posexplode("cuts").alias("number", "at"))
        .select(
            "conv_id",
            example_id.alias("example"),
            (token_start + offset).alias("start"),
            part_length.alias("length"),
            has_loss.alias("bears_loss"),
            F.substring("ids", offset * ID_BYTES + 1, part_length * ID_BYTES).alias(
                "ids"
            ),
        )
    )


def _assemble_examples(parts: DataFrame) -> DataFrame:
    """Concatenate each example's parts in order. The part count is bounded by its token count."""
    start, length = F.col("start"), F.col("length")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("start", "length", "bears_loss", "ids"))
    )
    loss_spans = F.transform(
        F.filter("parts", lambda part: part["bears_loss"]),
        lambda part: F.struct(
            (part["start"] - start).alias("start"),
            (part["start"] - start + part["length"]).alias("end"),
        ),
    )
    return (
        parts.groupBy("conv_id", "example")
        .agg(
            F.min(start).alias("start"),
            F.sum(length).alias("length"),
            F.sum(F.when(F.col("bears_loss"), length).otherwise(0)).alias(
                "loss_tokens"
            ),
            sorted_parts.alias("parts"),
        )
        .withColumns({"loss_spans": loss_spans, "ids": concat_token_ids("parts.ids")})
        .drop("example", "parts")
    )


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_file: str,
    limits: PackingLimits,
    *,
    end_id: int,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` and split them into examples.

    Each turn is encoded as ``role: text`` followed by ``end_id``. All its tokens contribute to the
    loss if its role is in ``loss_roles``. Returns ``conv_id``, ``start`` (conversation offset),
    ``length``, ``loss_tokens``, ``loss_spans`` (end-exclusive, relative to the example) and the
    packed ``ids``. A conversation within the limits becomes one example; longer ones are split
    without dropping tokens.

    A null role or text is omitted from its turn, and rows with a null ID form one conversation.
    Duplicate rows are dropped. Null turn numbers sort first; ties are broken by a hash of the turn.
    """
    turn_text = F.concat_ws(": ", "role", "text")
    turn_key = F.struct(
        "conv_id",
        "turn",
        F.xxhash64(turn_text).alias("draw"),
        holds(F.col("role").isin(*loss_roles)).alias("bears_loss"),
    )
    texts_df = turns.select(
        turn_key.alias("doc_id"), turn_text.alias("text")
    ).distinct()
    max_tokens = min(limits.tokens, limits.loss_tokens)
    tokenized_df = tokenize_into_segments(
        texts_df, tokenizer_file, end_id=end_id, max_tokens=max_tokens
    )
    loss_tokens = (
        F.when(F.col("doc_id.bears_loss"), F.col("length")).otherwise(0).alias("loss")
    )
    # Materialize because range partitioning scans its input twice.
    segments = materialize_parquet(
        tokenized_df.select("doc_id.*", "start", "length", loss_tokens, "ids")
    )
    order_cols = ["turn", "draw", "bears_loss", "start"]
    return _assemble_examples(
        _parts(
            add_running_totals(segments, ["conv_id"], order_cols, ["length", "loss"]),
            limits,
        )
    )
