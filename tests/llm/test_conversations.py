import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forecourt.frames import create_local_df
from forecourt.llm.conversations import build_conversation_examples
from forecourt.llm.jobs import INSTRUCTION_LIMITS, TOKENIZER_FILE, instruction_packing
from forecourt.llm.packing import PackingLimits
from tests.llm.corpus import passage, with_conflicting_columns
from tests.support import collect_rows, read_stored_table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_with_loss_mask(turns, tokenizer_path):
    """Return (token id, loss mask) pairs for each conversation. Turns must be in order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens_by_conv = defaultdict(list)
    for conv_id, _, role, text in turns:
        formatted_turn = ": ".join(part for part in (role, text) if part is not None)
        ids = [*tokenizer.encode(formatted_turn, add_special_tokens=False).ids, 2]
        tokens_by_conv[conv_id] += [(token, role == "assistant") for token in ids]
    return tokens_by_conv


def reassemble_conversations(examples, limits):
    tokens_by_conv = defaultdict(list)
    for row in sorted(examples, key=lambda row: row["start"]):
        mask = np.zeros(row["length"], bool)
        for span in row["loss_spans"]:
            mask[span["start"] : span["end"]] = True
        assert row["start"] == len(tokens_by_conv[row["conv_id"]])
        assert row["length"] <= limits.tokens
        assert row["loss_tokens"] == mask.sum() <= limits.loss_tokens
        tokens_by_conv[row["conv_id"]] += zip(
            np.frombuffer(row["ids"], "<u4"), mask, strict=True
        )
    return tokens_by_conv


def test_packing_preserves_conversations_and_respects_limits(spark, medium, file):
    turns = sorted(
        tuple(row.values())
        for row in collect_rows(read_stored_table("sf0.01", "conversations"))
    )
    packed = collect_rows(instruction_packing(spark, medium))
    assert reassemble_conversations(
        packed, INSTRUCTION_LIMITS
    ) == tokenize_with_loss_mask(turns, file)
    usage_by_sequence = defaultdict(lambda: np.zeros(3))
    for row in packed:
        usage_by_sequence[row["sequence_id"]] += row["length"], 1, row["loss_tokens"]
    utilization = np.array(list(usage_by_sequence.values())) / INSTRUCTION_LIMITS
    assert (
        None not in usage_by_sequence
        and utilization.max() <= 1
        and utilization[:, 0].mean() > 0.9
    )


@pytest.mark.parametrize(
    "limits",
    [PackingLimits(64, 4, 23), PackingLimits(50, 4, 80)],
    ids=["loss", "tokens"],
)
def test_preserves_all_tokens_of_long_and_edge_case_conversations(
    spark, many_partitions, file, limits
):
    # The chat turns are synthetic test data.
    turns = [
        *(
            (1, n, ("user", "assistant")[n % 2], passage("w", n % 17))
            for n in range(300)
        ),
        (2, 0, "assistant", passage("long", 3000)),
        (3, None, None, None),
        (3, 0, "user", ""),
        (3, 1, "assistant", None),
        (None, 0, None, "who asks?"),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, turns + turns[-3:], TURN_SCHEMA),
        ["doc_id", "ids", "loss"],
    )
    examples = collect_rows(
        build_conversation_examples(turns_df, file, limits, end_id=2)
    )
    assert reassemble_conversations(examples, limits) == tokenize_with_loss_mask(
        turns, file
    )
    assert sum(row["conv_id"] == 3 for row in examples) == 1


def test_tied_turns_are_not_interleaved_and_empty_input_yields_no_examples(spark, file):
    # The chat turns are synthetic test data.
    turns = [(1, 0, "user", passage("a", 9)), (1, 0, "assistant", passage("b", 9))]
    turns_df = create_local_df(spark, turns, TURN_SCHEMA)
    limits = PackingLimits(8, 2, 8)
    actual = reassemble_conversations(
        collect_rows(build_conversation_examples(turns_df, file, limits, end_id=2)),
        limits,
    )
    assert actual in (
        tokenize_with_loss_mask(turns, file),
        tokenize_with_loss_mask(turns[::-1], file),
    )
    assert (
        build_conversation_examples(turns_df.limit(0), file, limits, end_id=2).count()
        == 0
    )
