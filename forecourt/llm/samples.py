"""Bounded samples of labelled text for training the small classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.ordering import get_top_n_per_group


def sample_labelled_excerpts(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> tuple[list, list[str]]:
    """Return labels and texts for a class-balanced sample of up to ``max_documents`` documents.

    ``labels`` has ``doc_id`` and ``label``. A text longer than ``max_chars`` is cut to an excerpt
    starting at a hash-derived offset. The sample is independent of the input partitioning.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    ranked = get_top_n_per_group(
        valid_labels, ["label"], ["draw"], max_documents, "rank"
    )
    sampled = ranked.orderBy("rank", "label").limit(max_documents)
    max_offset = F.greatest(F.length("text") - max_chars, F.lit(0))
    start = (F.pmod("draw", max_offset + 1) + 1).cast("int")
    rows = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled), "doc_id")
        .select("rank", "label", F.substring("text", start, max_chars).alias("text"))
        .orderBy("rank", "label", "text")
        .take(max_documents)
    )
    return [row["label"] for row in rows], [row["text"] for row in rows]
