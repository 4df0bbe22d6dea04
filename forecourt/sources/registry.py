"""Stored linear models: the catalog tables that jobs read, and the registry they write."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import (
    Record,
    to_ddl,
    create_local_df,
    collect_single_record,
    collect_records,
)
from forecourt.functions.clock import EPOCH
from forecourt.operators.gates import ModelVersion, ReleaseDecision
from forecourt.operators.linear import ErrorMetrics, LinearModel, Term
from forecourt.sources.catalog import TABLE_TYPES, EmptySourceError, read_table
from forecourt.sources.storage import Journal

MODEL_NAME = "price_main"
# Models are collected to the driver as job parameters; this limit far exceeds any real catalog.
MAX_TERMS = 1_000_000


def _micros_to_datetime(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def _collect_versions(models_df: DataFrame, terms_df: DataFrame) -> list[ModelVersion]:
    micros_df = models_df.withColumn("created_at", F.unix_micros("created_at"))
    rows_by_model = defaultdict(list)
    for row in collect_records(
        micros_df.join(terms_df, "model_id", "left"), MAX_TERMS, "model terms"
    ):
        rows_by_model[row["model_id"]].append(row)

    def build_version(rows: list[Record]) -> ModelVersion:
        model_row = rows[0]
        terms = tuple(
            Term(row["feature"], row["coef"], row["feature_mean"], row["feature_std"])
            for row in sorted(rows, key=lambda row: (row["term_no"], row["feature"]))
            if row["feature"] is not None
        )
        model = LinearModel(model_row["intercept"], terms, model_row["model_id"])
        created_at = _micros_to_datetime(model_row["created_at"])
        return ModelVersion(
            model_row["model_name"], created_at, model_row["train_status"], model
        )

    return [build_version(rows) for rows in rows_by_model.values()]


def read_versions(spark: SparkSession, data_dir: str) -> list[ModelVersion]:
    """Read all model versions from the ``price_models`` and ``model_terms`` tables."""
    models_df = read_table(spark, data_dir, "price_models")
    return _collect_versions(models_df, read_table(spark, data_dir, "model_terms"))


def get_latest_version(spark: SparkSession, data_dir: str) -> ModelVersion:
    """Return the most recently created version, breaking ties by highest id."""
    models_df = read_table(spark, data_dir, "price_models")
    latest_df = models_df.orderBy(F.desc("created_at"), F.desc("model_id")).limit(1)
    versions = _collect_versions(latest_df, read_table(spark, data_dir, "model_terms"))
    if not versions:
        raise EmptySourceError("there is no stored model")
    return versions[0]


def get_latest_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Return the latest model, used for scoring and explanations."""
    return get_latest_version(spark, data_dir).model


def last_trained_at(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the creation time of the latest model in ``price_models``, if any."""
    models_df = read_table(spark, data_dir, "price_models")
    latest_micros = collect_single_record(
        models_df.agg(F.max(F.unix_micros("created_at")).alias("at"))
    )["at"]
    return None if latest_micros is None else _micros_to_datetime(latest_micros)


def model_to_record(model: LinearModel) -> Record:
    """Convert a model to a JSON-serializable record."""
    terms = [term._asdict() for term in model.terms]
    return {"model_id": model.model_id, "intercept": model.intercept, "terms": terms}


def model_from_record(stored: Record) -> LinearModel:
    """Rebuild a model from the output of ``model_to_record``."""
    terms = tuple(Term(**term) for term in stored["terms"])
    return LinearModel(stored["intercept"], terms, stored["model_id"])


def _version_to_record(version: ModelVersion) -> Record:
    record = {"name": version.name, "created_at": version.created_at}
    return {
        **record,
        "train_status": version.train_status,
        **model_to_record(version.model),
    }


def _version_from_record(stored: Record) -> ModelVersion:
    created_at = datetime.fromisoformat(stored["created_at"])
    model = model_from_record(stored)
    return ModelVersion(stored["name"], created_at, stored["train_status"], model)


class Servable(NamedTuple):
    """A model and the one-hot vocabulary used to encode cars for it."""

    model: LinearModel
    indicators: Mapping[str, Sequence[str]] = cars.ONE_HOT_FEATURES


def load_serving_model(
    spark: SparkSession,
    data_dir: str,
    registry_path: str | None,
    name: str,
    pointer: str,
) -> Servable:
    """Load the model at a registry pointer or, with no registry, the latest in ``price_models``."""
    if registry_path is None:
        return Servable(get_latest_model(spark, data_dir))
    return ModelRegistry(spark, registry_path).servable(name, pointer)


class ModelRegistry:
    """Retained versions with their terms and metrics, and two pointers per model name.

    ``current`` is the last version trained and ``live`` the one released for serving. All
    state is one small document, so a pointer can never reference a partially saved model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Journal(spark, path)

    def state(self) -> Record:
        """Return the ``versions``, ``retired`` ids, and ``current`` and ``live`` ids by name."""
        return self._journal.latest() or {
            "versions": [],
            "retired": [],
            "current": {},
            "live": {},
        }

    def versions(self) -> list[ModelVersion]:
        return [_version_from_record(record) for record in self.state()["versions"]]

    def entry(self, name: str, pointer: str = "live") -> Record | None:
        """Return the full record of the version that a pointer references, if any."""
        state = self.state()
        model_id = state[pointer].get(name)
        return next(
            (record for record in state["versions"] if record["model_id"] == model_id),
            None,
        )

    def load(self, name: str, pointer: str = "live") -> LinearModel | None:
        """Load the model that a pointer references, if any."""
        record = self.entry(name, pointer)
        return model_from_record(record) if record else None

    def servable(self, name: str, pointer: str = "live") -> Servable:
        """Load the model that a pointer references, with its vocabulary. Raise if there is none."""
        record = self.entry(name, pointer)
        if record is None:
            raise EmptySourceError(f"there is no {pointer} version of the model {name}")
        model_indicators = record.get("details", {}).get("indicators", {})
        return Servable(
            model_from_record(record), cars.ONE_HOT_FEATURES | model_indicators
        )

    def test_errors(self, model: LinearModel) -> ErrorMetrics:
        """Return the test-set error metrics saved with a version, or empty metrics."""
        record = next(
            v for v in self.state()["versions"] if v["model_id"] == model.model_id
        )
        metrics = record.get("details", {}).get("splits", {}).get("test")
        return (
            ErrorMetrics(metrics["row_count"], metrics["mse"], metrics["r2"])
            if metrics
            else ErrorMetrics(0)
        )

    def trained_for(self, request: str) -> LinearModel | None:
        """Return the model saved for a training request, if any."""
        matches = (
            record
            for record in self.state()["versions"]
            if record.get("request") == request
        )
        return next(map(model_from_record, matches), None)

    def save(
        self,
        name: str,
        model: LinearModel,
        created_at: datetime,
        details: Record,
        *,
        request: str | None = None,
        above_id: int = 0,
    ) -> LinearModel:
        """Store a model under a new id and make it current. Idempotent per ``request``."""
        if request is not None and (existing_model := self.trained_for(request)):
            return existing_model
        state = self.state()
        used_ids = [
            above_id,
            *state["retired"],
            *(v["model_id"] for v in state["versions"]),
        ]
        model = replace(model, model_id=max(used_ids) + 1)
        record = _version_to_record(ModelVersion(name, created_at, "SUCCESS", model))
        state["versions"].append({**record, "details": details, "request": request})
        state["current"][name] = model.model_id
        self._journal.append(state)
        return self.load(name, "current")

    def put_live(self, name: str, model_id: int) -> None:
        """Promote a version to ``live``. The caller is responsible for validating it."""
        state = self.state()
        if state["live"].get(name) != model_id:
            state["live"][name] = model_id
            self._journal.append(state)

    def release(
        self, versions: Sequence[ModelVersion], decisions: Sequence[ReleaseDecision]
    ) -> None:
        """Keep the retained versions, retire the rest, and update the live pointers."""
        state = self.state()
        records_by_id = {
            version.model.model_id: _version_to_record(version) for version in versions
        }
        records_by_id |= {record["model_id"]: record for record in state["versions"]}
        evaluated_names = {decision.model_name for decision in decisions}
        live = {
            name: model_id
            for name, model_id in state["live"].items()
            if name not in evaluated_names
        }
        live |= {
            decision.model_name: decision.model_id
            for decision in decisions
            if decision.live
        }
        dropped_ids = {
            decision.model_id for decision in decisions if not decision.retained
        }
        retained_ids = sorted(records_by_id.keys() - dropped_ids)
        retired_ids = sorted((dropped_ids | set(state["retired"])) - set(retained_ids))
        previous = (
            sorted(v["model_id"] for v in state["versions"]),
            state["retired"],
            state["live"],
        )
        if (retained_ids, retired_ids, live) != previous:
            changes = {
                "versions": [records_by_id[i] for i in retained_ids],
                "retired": retired_ids,
                "live": live,
            }
            self._journal.append(state | changes)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the retained versions in the ``price_models`` and ``model_terms`` schemas."""
        versions = self.versions()
        model_rows = [
            (v.model.model_id, v.name, v.created_at, v.train_status, v.model.intercept)
            for v in versions
        ]
        term_rows = [
            (version.model.model_id, term_no, *term)
            for version in versions
            for term_no, term in enumerate(version.model.terms, start=1)
        ]
        return (
            create_local_df(
                self._spark, model_rows, to_ddl(TABLE_TYPES["price_models"])
            ),
            create_local_df(self._spark, term_rows, to_ddl(TABLE_TYPES["model_terms"])),
        )
