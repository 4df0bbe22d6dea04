"""Jobs that run the corpus operators on stored tables with production settings."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.llm import (
    conversations,
    extraction,
    imatch,
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    substrings,
    tokens,
    url_filter,
    warc,
)
from forecourt.llm.url_filter import ALLOW, BLOCK, UrlRule
from forecourt.llm.words import extract_words
from forecourt.session import resolve_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LIMITS = packing.PackingLimits(tokens=4096, segments=1024, loss_tokens=4096)
INSTRUCTION_LIMITS = packing.PackingLimits(tokens=4096, segments=16, loss_tokens=3328)
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _resolve_tokenizer_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_and_pack(
    documents: DataFrame, tokenizer_dir: str | None = None, *, keep_ids: bool = True
) -> DataFrame:
    """Tokenize and pack plain documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.

    Every token in a segment contributes to the loss except the first, which has no context.
    """
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir)
    segments = tokens.tokenize_into_segments(
        documents,
        tokenizer_path,
        end_id=END_OF_DOCUMENT,
        max_tokens=SEQUENCE_LIMITS.tokens,
    )
    examples = segments.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *(["ids"] if keep_ids else []),
    )
    return packing.pack_examples(
        examples, F.col("length"), F.col("length") - 1, SEQUENCE_LIMITS
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit_language_model(documents.filter("NOT held_out"))
    predictions = language.identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document, and hash the remainder."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated = substrings.remove_repeated_passages(documents).withColumn(
        "kept", extract_words("kept_text")
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document tokens into sequences of at most 4,096 tokens."""
    return tokenize_and_pack(
        read_corpus(spark, data_dir), tokenizer_dir, keep_ids=False
    )


def instruction_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations subject to limits on tokens, segments and response (loss) tokens."""
    examples = conversations.build_conversation_examples(
        read_corpus(spark, data_dir, "conversations"),
        _resolve_tokenizer_path(tokenizer_dir),
        INSTRUCTION_LIMITS,
        end_id=END_OF_DOCUMENT,
    )
    return packing.pack_examples(
        examples, F.col("length"), F.col("loss_tokens"), INSTRUCTION_LIMITS
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Write the pages to dictionary-compressed WARC files and read back the record metadata."""
    archive_dir = f"{resolve_output_dir(spark, 'warc_round_trip', out_dir)}/archives"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir, now)
    return warc.read_archives(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates.group_near_duplicates(read_corpus(spark, data_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents with source weights of 1, 2 and 3, assigned round-robin."""
    plan = mixing.plan_mix(
        read_corpus(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping boilerplate such as menus, ads and comments."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def url_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, or by its similarity to URLs that match a rule."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint, which is robust to small edits."""
    documents = read_corpus(spark, data_dir)
    return imatch.fingerprint_texts(documents, imatch.build_lexicon(documents))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics; ``kept`` documents pass the base rules and are mostly content."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    model = quality.fit_line_model(documents, read_corpus(spark, data_dir, "labels"))
    return quality.evaluate_quality(documents, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "content_share"),
    )
