"""Deduplicate long substrings across documents using suffix automata.

Documents are streamed through the automata of reference shards, and the maximal spans of
their matching statistics are removed. Matching every document against every shard would take
quadratic time, so passages are first routed to candidate shards by hash:

1. Each window of ``min_words`` words gets a key that identical windows share. The key is the
   window's anchor (its minimum n-gram hash, or minimizer), which many adjacent windows have in
   common. If the anchor is frequent, the hash of the whole window is used instead.
2. A key that occurs in multiple documents is assigned to a shard of the earliest one.
3. A shard of whole-window keys needs only that earliest document's passages. The automata of the
   hottest such shards are broadcast, so a very common passage is never shuffled to a single task.
4. The remaining passages are shuffled by shard. Each document is matched against the shard's
   automaton and then added to it.

Hashes only select candidates: every removed span is an exact word-for-word match.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import create_local_df, materialize
from forecourt.llm.automaton import SuffixAutomaton
from forecourt.llm.batches import (
    flat_map_texts,
    map_partitions,
    iter_rows,
    with_text_columns,
)
from forecourt.llm.words import (
    WORD_PATTERN,
    run_offsets,
    build_rolling_hash,
    split_words,
    window_starts,
    extract_words,
)

# A long reference document is split into multiple shards, one per block of this many words.
_SHARD_WORDS = 2048
_WINDOW_RUNS_SCHEMA = "key bigint, whole boolean, doc_id bigint, start int, windows int"
_WORD_AND_SPACE_PATTERN = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _compute_window_runs(
    texts: pa.Array, doc_ids: pa.Array, width: int, frequent_anchors: np.ndarray
) -> dict[str, Any]:
    """Return one row per run of windows with the same key. ``frequent_anchors`` must be sorted."""
    words = split_words(texts)
    rolling_hash = build_rolling_hash(words)
    starts, text_indices = window_starts(words.offsets, width)
    anchor_words = max(width // 3, 1)
    positions = np.arange(len(words.codes) - anchor_words + 1)
    anchors = rolling_hash(positions, positions + anchor_words).view(np.int64)
    keys = _sliding_minimum(anchors, width - anchor_words + 1)[starts]

    runs = run_offsets(keys)
    left, right = (
        np.searchsorted(frequent_anchors, keys[runs[:-1]], side)
        for side in ("left", "right")
    )
    is_frequent = np.repeat(left < right, np.diff(runs))
    keys[is_frequent] = rolling_hash(
        starts[is_frequent], starts[is_frequent] + width
    ).view(np.int64)

    runs = run_offsets(text_indices, keys)
    run_starts = runs[:-1]
    return {
        "key": keys[run_starts],
        "whole": is_frequent[run_starts],
        "doc_id": doc_ids.take(text_indices[run_starts]),
        "start": starts[run_starts] - words.offsets[text_indices[run_starts]],
        "windows": np.diff(runs),
    }


def _build_window_runs_df(
    texts: DataFrame, width: int, frequent_anchors: np.ndarray
) -> DataFrame:
    anchors_bc = texts.sparkSession.sparkContext.broadcast(frequent_anchors)
    return flat_map_texts(
        texts,
        lambda *chunk: _compute_window_runs(*chunk, width, anchors_bc.value),
        _WINDOW_RUNS_SCHEMA,
    )


def _find_frequent_anchors(
    texts: DataFrame, width: int, threshold: int, limit: int
) -> np.ndarray:
    """Return the top ``limit`` anchors seen more than ``threshold`` times, sorted by hash."""
    counts_df = (
        _build_window_runs_df(texts, width, np.empty(0, np.int64))
        .groupBy("key")
        .count()
    )
    top_df = (
        counts_df.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "key")
        .limit(limit)
    )
    return np.sort(top_df.select("key").toArrow()["key"].to_numpy())


def _assign_shards(window_runs_df: DataFrame, width: int) -> DataFrame:
    """Assign each document's word ranges to shards, merging adjacent windows into one passage."""
    key_owners_df = (
        window_runs_df.groupBy("key")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("latest"),
            F.floor(F.min("start") / _SHARD_WORDS).alias("stretch"),
        )
        .filter("latest > owner")
    )
    # Materialize the aggregate so it is a plain join input and Spark can split skewed keys.
    routed_df = window_runs_df.join(materialize(key_owners_df), "key").select(
        "doc_id",
        F.xxhash64("owner", "stretch", "whole").alias("shard"),
        (F.col("whole") & (F.col("doc_id") == F.col("owner"))).alias("is_reference"),
        "start",
        "windows",
    )
    window_spec = Window.partitionBy("doc_id", "shard").orderBy("start")
    end = F.col("start") + F.col("windows")
    has_gap = F.col("start") > F.lag(end).over(window_spec)
    return (
        routed_df.withColumn("passage", F.count_if(has_gap).over(window_spec))
        .groupBy("doc_id", "shard", "is_reference", "passage")
        .agg(
            F.min("start").alias("start"),
            (F.max(end) - F.min("start") + width - 1).alias("size"),
        )
        .drop("passage")
    )


def _extract_passages(
    texts: DataFrame, assignments_df: DataFrame, few: bool = False
) -> DataFrame:
    """Return the space-joined words of each shard assignment, splitting each text only once.

    Texts that share an id each get all of its assignments; ``text_hash`` separates their matches.
    """
    assignment_list = F.collect_list(F.struct("shard", "start", "size")).alias("visits")
    by_document_df = assignments_df.groupBy("doc_id").agg(assignment_list)
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    text_hash = F.xxhash64("text").alias("text_hash")
    return (
        texts.join(F.broadcast(by_document_df) if few else by_document_df, "doc_id")
        .select("doc_id", text_hash, "visits", extract_words("text").alias("words"))
        .select("doc_id", "text_hash", "words", F.inline("visits"))
        .filter(F.col("start") < F.size("words"))
        .select("shard", "doc_id", "text_hash", "start", passage.alias("passage"))
    )


def _build_hot_shard_automata(
    texts: DataFrame, assignments_df: DataFrame, width: int, word_budget: int
) -> dict[int, bytes]:
    """Build automata for the hottest whole-window shards, up to ``word_budget`` words in total."""
    size = F.sum(F.when(F.col("is_reference"), F.col("size"))).alias("size")
    shard_stats_df = assignments_df.groupBy("shard").agg(
        size, F.count("*").alias("visits")
    )
    ranked_df = shard_stats_df.filter(F.col("size") <= word_budget).orderBy(
        F.desc("visits"), "shard"
    )
    hot_shards = []
    for shard, word_count, _ in ranked_df.take(word_budget // width):
        if word_count <= word_budget:
            hot_shards.append([shard])
            word_budget -= word_count
    if not hot_shards:
        return {}

    hot_shards_df = F.broadcast(
        create_local_df(texts.sparkSession, hot_shards, "shard bigint")
    )
    references_df = _extract_passages(
        texts,
        assignments_df.filter("is_reference").join(hot_shards_df, "shard"),
        few=True,
    )
    rows = sorted(references_df.select("shard", "passage").distinct().collect())
    automata = {}
    for shard, passages in groupby(rows, lambda row: row[0]):
        automaton = SuffixAutomaton()
        for _, passage in passages:
            automaton.add(passage.split(" "))
        automata[shard] = automaton.stored()
    return automata


def _match_sorted_passages(
    rows: Iterable[tuple], prebuilt_automata: Mapping[int, bytes], width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Match passages, sorted by shard and document, against earlier documents in their shard."""
    for shard, shard_rows in groupby(rows, lambda row: row[0]):
        automaton = SuffixAutomaton(prebuilt_automata.get(shard))
        pending_passages = []
        for doc_id, passages in groupby(shard_rows, lambda row: row[1]):
            while pending_passages:
                automaton.add(pending_passages.pop())
            for _, _, text_hash, start, passage in passages:
                words = passage.split(" ")
                matches = automaton.maximal_matches(words, width)
                for match_start, match_end in matches:
                    yield doc_id, text_hash, start + match_start, start + match_end
                if shard not in prebuilt_automata and matches != [(0, len(words))]:
                    pending_passages.append(words)


def _find_maximal_matches(
    texts: DataFrame, assignments_df: DataFrame, automata: dict[int, bytes], width: int
) -> DataFrame:
    """Return a map of text hash to maximal matches for each matched id. Matches may overlap."""
    spark = texts.sparkSession
    automata_bc = spark.sparkContext.broadcast(automata)
    hot_shards_df = F.broadcast(create_local_df(spark, zip(automata), "shard bigint"))
    hot_passages_df = _extract_passages(
        texts,
        assignments_df.filter("NOT is_reference").join(
            hot_shards_df, "shard", "left_semi"
        ),
    )
    shuffled_passages_df = _extract_passages(
        texts, assignments_df.join(hot_shards_df, "shard", "left_anti")
    ).repartition("shard")
    spans_df = map_partitions(
        hot_passages_df.unionByName(shuffled_passages_df).sortWithinPartitions(
            "shard", "doc_id"
        ),
        lambda batches: _match_sorted_passages(
            iter_rows(batches), automata_bc.value, width
        ),
        "doc_id bigint, text_hash bigint, start int, end int",
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    by_text_df = spans_df.groupBy("doc_id", "text_hash").agg(
        sorted_spans.alias("spans")
    )
    entries = F.collect_list(F.struct("text_hash", "spans"))
    return by_text_df.groupBy("doc_id").agg(
        F.map_from_entries(entries).alias("removed_spans")
    )


def _with_matches(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each row's matches. Joining on id alone lets Spark reuse the shuffle of the texts."""
    row_spans = F.try_element_at("removed_spans", F.xxhash64("text"))
    return documents.join(matches, "doc_id", "left").withColumn(
        "removed_spans", row_spans
    )


def _merge_matches(matches: Iterable[dict[str, int]]) -> list[dict[str, int]]:
    spans = []
    for match in matches:
        if spans and match["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], match["end"])
        else:
            spans.append(match)
    return spans


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> dict[str, Any]:
    removed_spans = [
        _merge_matches(row_matches or ()) for row_matches in matches.to_pylist()
    ]
    kept_texts = [None] * len(texts)
    n_removed = [0] * len(texts)
    for row, spans in enumerate(removed_spans):
        if spans:
            words = _WORD_AND_SPACE_PATTERN.findall(texts[row].as_py())
            bounds = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(words),
            ]
            kept_segments = [
                words[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
            kept_texts[row] = "".join(map("".join, kept_segments)).rstrip(" \t\n\v\f\r")
            n_removed[row] = len(words) - sum(map(len, kept_segments))
    return {
        "removed_spans": removed_spans,
        "n_removed": n_removed,
        "kept_text": kept_texts,
    }


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    broadcast_words: int = 500_000,
    frequent_above: int = 16,
    max_frequent: int = 500_000,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Adds ``removed_spans`` (zero-based, end-exclusive word positions), ``n_removed`` and
    ``kept_text``, which preserves the whitespace after each word. Matches are computed on the
    original input, and duplicates within a single document are retained. Texts without matches
    (including null, empty and short ones) and rows with a null id are returned unchanged. Rows
    that share an id are not deduplicated against each other; each is matched on its own text.

    The remaining arguments only limit broadcast size and never affect the result. Broadcast
    automata hold at most ``broadcast_words`` words in total, and at most ``max_frequent`` anchors
    seen more than ``frequent_above`` times are broadcast.
    """
    non_null_id_df = documents.drop("removed_spans").filter(F.col("doc_id").isNotNull())
    texts = non_null_id_df.select("doc_id", "text")
    frequent_anchors = _find_frequent_anchors(
        texts, min_words, frequent_above, max_frequent
    )
    assignments_df = materialize(
        _assign_shards(
            _build_window_runs_df(texts, min_words, frequent_anchors), min_words
        )
    )
    automata = _build_hot_shard_automata(
        texts, assignments_df, min_words, broadcast_words
    )
    matched_df = _with_matches(
        non_null_id_df,
        _find_maximal_matches(texts, assignments_df, automata, min_words),
    )
    null_id_df = documents.drop("removed_spans").filter(F.col("doc_id").isNull())
    deduplicated_df = with_text_columns(
        matched_df.unionByName(null_id_df, allowMissingColumns=True),
        _remove_matched_spans,
        "removed_spans array<struct<start:int,end:int>>, n_removed bigint, kept_text string",
        "removed_spans",
    )
    return deduplicated_df.withColumn("kept_text", F.coalesce("kept_text", "text"))
