import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.frames import create_local_df
from forecourt.llm.jobs import tokenize_and_pack, sequence_packing
from forecourt.llm.packing import (
    PackingLimits,
    assemble_sequences,
    pack_examples,
    place,
)
from forecourt.llm.tokens import tokenize_into_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    passage,
    with_conflicting_columns,
)
from tests.support import index_by_key, collect_rows, read_stored_table


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, tokenizer_path):
    encode = Tokenizer.from_file(tokenizer_path).encode_batch
    encodings = encode([text or "" for text in texts], add_special_tokens=False)
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def assemble_contiguous_sequences(rows, length_col="length"):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["offset"], row[length_col])):
        assert row["offset"] == sum(
            part[length_col] for part in sequences[row["sequence_id"]]
        )
        sequences[row["sequence_id"]].append(row)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segment_token_ids_match_tokenizer_output(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's ΟΔΟΣ \u0301a<|endoftext|>b  <|startoftext|> they'll\x85go",
    ]
    rng = random.Random(7)
    fragments = [*"aSt'.,!<|>7éÉßµªİ…\u0301  \n", "ll", "<|ENDOFTEXT|>"]
    texts.append("".join(rng.choices(fragments, k=50_000)))
    documents = with_conflicting_columns(
        make_documents(spark, texts), ["ids", "start", "length"]
    )
    segments = collect_rows(
        tokenize_into_segments(
            documents, tokenizer_file(name), end_id=2, max_tokens=4096
        )
    )
    for doc_id, ids in enumerate(encode_texts(texts, tokenizer_file(name))):
        actual = {
            row["start"]: row["ids"] for row in segments if row["doc_id"] == doc_id
        }
        assert actual == {
            start: ids[start : start + 4096].tobytes()
            for start in range(0, len(ids), 4096)
        }


def test_packing_preserves_all_tokens_with_high_utilization(spark, medium):
    texts = index_by_key(read_stored_table("sf0.01", "documents"), "doc_id", "text")
    token_ids_by_doc = dict(zip(texts, encode_texts(texts.values(), tokenizer_file())))
    segments = collect_rows(sequence_packing(spark, medium))
    for row in segments:
        token_ids = token_ids_by_doc[row["doc_id"]]
        assert row["doc_tokens"] == len(token_ids)
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] :][: row["length"]]
        )
    lengths = [
        sum(row["length"] for row in parts)
        for parts in assemble_contiguous_sequences(segments).values()
    ]
    assert sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.99 * 4096


def test_dot_product_heuristic_pairs_complementary_examples():
    tokens, loss_tokens = [6, 5, 4, 4], [0, 5, 4, 0]
    sequence_ids, offsets = place(
        np.array([tokens, [1] * 4, loss_tokens]), PackingLimits(10, 2, 5)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [4, 0, 0, 5])


def test_packing_respects_all_limits_and_leaves_invalid_examples_unassigned(spark):
    rng = random.Random(4)
    sizes = [
        (size, rng.randint(0, min(size, 60))) for size in rng.choices(range(90), k=600)
    ]
    invalid_sizes = [(None, 1), (1, None), (-1, 0), (257, 0), (100, 65)]
    examples = create_local_df(
        spark, [*sizes, *[(30, 5)] * 300, *invalid_sizes], "size int, answer int"
    )
    input_df = with_conflicting_columns(
        examples, ["tokens", "row", "offset", "pool", "count"]
    )
    limits = PackingLimits(256, 6, 64)
    rows = collect_rows(
        pack_examples(input_df, F.col("size"), F.col("answer"), limits, pool_size=300)
    )
    unassigned = {
        (row["size"], row["answer"]) for row in rows if row["sequence_id"] is None
    }
    assert len(rows) == 905 and unassigned == set(invalid_sizes)
    sequences = assemble_contiguous_sequences(
        [row for row in rows if row["offset"] is not None], "size"
    )
    usage = [
        [
            sum(row["size"] for row in parts),
            len(parts),
            sum(row["answer"] for row in parts),
        ]
        for parts in sequences.values()
    ]
    utilization = np.array(usage) / limits
    assert utilization.max() <= 1 and utilization.mean(axis=0).max() > 0.9


def test_sequences_are_assembled_in_offset_order(spark):
    segments = tokenize_and_pack(
        make_documents(spark, [passage("w", size) for size in (5, 700, 2000, 90)])
    )
    expected = {
        sequence_id: b"".join(row["ids"] for row in parts)
        for sequence_id, parts in assemble_contiguous_sequences(
            collect_rows(segments)
        ).items()
    }
    assert index_by_key(assemble_sequences(segments), "sequence_id", "ids") == expected


def test_handles_empty_input(spark):
    assert tokenize_and_pack(make_documents(spark, [])).count() == 0
