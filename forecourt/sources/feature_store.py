"""Versioned feature groups: tables of features and a label, with a key and an event time."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import Record
from forecourt.functions.columns import first_match
from forecourt.operators.design import Design
from forecourt.operators.joins import merge_by_key
from forecourt.operators.ordering import latest_per_key
from forecourt.operators.profiling import value_type
from forecourt.session import run_concurrently
from forecourt.sources.catalog import SchemaError, require_columns, require_types
from forecourt.sources.tables import Table

MIN_FEATURES = 5
# The ingestion order of updates; null for rows that have never been updated.
SEQUENCE_COLUMN = "ingest_seq"


@dataclass(frozen=True)
class FeatureView:
    """The role of each column of a feature group.

    The features named in ``indicators`` are stored as one ordinal per field; see ``Design``.
    """

    key: str
    event_time: str
    label: str
    features: Sequence[str]
    indicators: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @cached_property
    def design(self) -> Design:
        return Design(self.features, self.indicators)

    @property
    def columns(self) -> list[str]:
        return [self.key, self.event_time, *self.model_columns]

    @property
    def model_columns(self) -> list[str]:
        """The feature and label columns for training. The key and event time are never features."""
        return [*self.design.columns, self.label]

    def check_ready(self, df: DataFrame) -> None:
        """Raise unless the DataFrame has the view's columns and enough features for training."""
        require_columns(df, self.columns, "the feature group")
        if len(self.features) < MIN_FEATURES:
            raise SchemaError(
                f"training needs {MIN_FEATURES} features, not {len(self.features)}"
            )

    def is_placed(self) -> Column:
        """Return whether a row has the non-null key and event time required for a merge."""
        return F.isnotnull(self.key) & F.isnotnull(self.event_time)

    def known_at(self, df: DataFrame, as_of: datetime) -> DataFrame:
        """Return the rows servable at ``as_of``, with the sequence column and without the label."""
        as_of_df = with_sequence(df).filter(
            self.is_placed() & (F.col(self.event_time) <= as_of)
        )
        return as_of_df.select(
            self.key, self.event_time, SEQUENCE_COLUMN, *self.design.columns
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key by event time. Ties go to the row ingested last."""
        return latest_per_key(df, [self.key], [self.event_time, SEQUENCE_COLUMN])


def with_sequence(df: DataFrame) -> DataFrame:
    """Add a null sequence column if the DataFrame doesn't have one."""
    if SEQUENCE_COLUMN in df.columns:
        return df
    return df.withColumn(SEQUENCE_COLUMN, F.lit(None).cast("bigint"))


def merge_updates(
    stored: DataFrame, updates: DataFrame, view: FeatureView
) -> DataFrame:
    """Return the latest full row per key, with its ``action`` since the group was published.

    Updates are first deduplicated by key, so the join is one-to-one however often a key is
    updated. Stored columns outside the view, such as a source id, are preserved for each key.
    """
    if "action" not in stored.columns:
        stored = with_sequence(stored).withColumn("action", F.lit("kept"))
    return merge_by_key(
        stored, view.newest(updates), [view.key], partial(_upsert_latest, view=view)
    )


def _upsert_latest(
    stored: DataFrame, updates: DataFrame, view: FeatureView
) -> DataFrame:
    value_cols = [name for name in (*view.columns, SEQUENCE_COLUMN) if name != view.key]
    passthrough_cols = [name for name in stored.columns if name not in value_cols]
    old_df = stored.select(*passthrough_cols, F.struct(*value_cols).alias("old"))
    new_df = updates.select(view.key, F.struct(*value_cols).alias("new"))

    def ordering_key(side: str) -> Column:
        return F.struct(f"{side}.{view.event_time}", f"{side}.{SEQUENCE_COLUMN}")

    is_newer = F.isnotnull("new") & (ordering_key("new") > ordering_key("old"))
    is_inserted = F.isnull("old") | (F.col("action") == "inserted")
    merged_cols = {
        "row": F.when(is_newer, F.col("new")).otherwise(F.col("old")),
        "action": first_match(
            {"inserted": is_inserted, "updated": is_newer}, F.col("action")
        ),
    }
    return (
        old_df.join(new_df, view.key, "full")
        .withColumns(merged_cols)
        .select(*passthrough_cols, "row.*")
    )


class FeatureGroup:
    """One version of a named group. Rows, schema, view and row count are committed atomically."""

    def __init__(
        self, spark: SparkSession, store_path: str, name: str, version: int = 1
    ):
        self.name, self.version = name, version
        self.path = f"{store_path}/{name}/v{version}"
        self._table = Table(spark, f"{self.path}/rows")
        self.quarantine = Table(spark, f"{self.path}/quarantine")

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def metadata(self) -> Record:
        """Return the name, version, view, feature types, row count and publisher's ``details``."""
        if not self.exists():
            raise FileNotFoundError(
                f"no feature group {self.name} in version {self.version}"
            )
        return self._table.metadata()

    def view(self) -> FeatureView:
        return FeatureView(**self.metadata()["view"])

    def publish(
        self,
        df: DataFrame,
        view: FeatureView,
        describe: Callable[[DataFrame], Record] | None = None,
    ) -> bool:
        """Publish the rows unless this version exists. Return whether they were published.

        ``describe`` is called with the written rows, and its result is stored as ``details``.
        """
        if self.exists():
            return False
        require_columns(df, view.columns, f"feature group {self.name}")
        types = {
            name: value_type(dtype)
            for name, dtype in df.select(*view.design.plain).dtypes
        }
        staged = self._table.stage(df)
        staged_df = self._table.preview(staged)
        metadata = {
            "name": self.name,
            "version": self.version,
            "view": asdict(view),
            "feature_types": types | dict.fromkeys(view.indicators, "integer"),
            "row_count": staged_df.count(),
            "details": describe(staged_df) if describe else {},
        }
        self._table.commit(staged, metadata=metadata)
        return True

    def upsert(self, updates: DataFrame) -> None:
        """Upsert full rows. Rows with a null key or event time are quarantined idempotently."""
        stored_df, view = self.read(), self.view()
        expected_types = dict(stored_df.select(*view.columns).dtypes)
        require_types(
            updates, {**expected_types, SEQUENCE_COLUMN: "bigint"}, "the updates"
        )

        reason = F.when(F.isnull(view.key), "no_key").otherwise("no_event_time")
        invalid_df = updates.filter(~view.is_placed()).withColumn("reason", reason)
        if self.quarantine.exists():
            invalid_df = invalid_df.join(
                self.quarantine.read(), SEQUENCE_COLUMN, "left_anti"
            )
        valid_df = updates.filter(view.is_placed())
        staged, _ = run_concurrently(
            stored_df.sparkSession,
            lambda: self._table.stage(merge_updates(stored_df, valid_df, view)),
            lambda: self.quarantine.append(invalid_df),
        )
        row_count = self._table.preview(staged).count()
        self._table.commit(staged, metadata={**self.metadata(), "row_count": row_count})
