"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. The first four preserve the document columns;
the last returns token ID segments with their positions in the packed sequences.

All stages handle edge cases: empty input produces empty output, texts are never truncated,
and extra columns pass through the first four stages regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import jobs, mixing, near_duplicates, quality, substrings
from forecourt.session import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts are dropped. Rows are evaluated on their text only, so duplicate rows
    get the same result.
    """
    model = quality.fit_line_model(docs, jobs.read_corpus(spark, sf_dir, "labels"))
    evaluated_df = quality.evaluate_quality(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return evaluated_df.filter("kept").select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ID in each cluster.

    Rows with no words or a null ID are retained. Rows sharing an ID are kept or dropped together.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, and drop documents left empty.

    ``n_chars`` is recomputed. Rows with no words or a null ID pass through unchanged, and
    rows sharing an ID are not deduplicated against each other.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduped_df = substrings.remove_repeated_passages(nested_df)
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("kept_text") != "")
    )
    flattened_df = retained_df.select("others.*", F.col("kept_text").alias("text"))
    return flattened_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    Copies keep their ID, even if it is null or not unique. A null source is treated as a
    separate source, and rows with no words are dropped.
    """
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(jobs.SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the segments into sequences.

    A null or empty text produces one segment containing the end-of-document token ID.
    """
    return jobs.tokenize_and_pack(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    Each stage writes to its own subdirectory of ``out_dir``, or of the shared directory if unset.
    """
    output_dir = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = jobs.read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
