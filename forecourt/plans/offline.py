"""Offline experiment pipeline: preprocess, train and evaluate stages that exchange files.

Each stage reads only the outputs of upstream stages, and is skipped if its inputs and
parameters are unchanged since its last completed run. The CSV files store one-hot features as
one ordinal index per field, and ``indicators.json`` lists the categories in index order.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import Record, materialize, collect_single_record
from forecourt.functions.columns import all_of
from forecourt.functions.features import base_features
from forecourt.functions.splits import TEST_FRACTION, hashed_fold, split_name
from forecourt.operators import encoding
from forecourt.operators.design import Design
from forecourt.operators.evaluation import compute_error_metrics, compute_residuals
from forecourt.operators.fingerprint import content_hash
from forecourt.operators.linear import LinearModel, cross_validate, fit_least_squares
from forecourt.operators.selection import run_recursive_elimination
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources import csv_exports
from forecourt.sources.catalog import read_table
from forecourt.sources.feature_store import MIN_FEATURES
from forecourt.sources.registry import model_from_record, model_to_record
from forecourt.sources.stages import StageRunner
from forecourt.sources.storage import Folder, to_json
from forecourt.sources.tables import Table

_KEY_COLUMNS = ("file_id", "line_no")
_NUMERIC_FEATURES = (
    "mileage_kmpl",
    "engine_cc",
    "owner_count",
    "accidents_reported",
    "car_age",
    "has_accident",
    "service_history_encoded",
)


@dataclass(frozen=True)
class PreprocessParams:
    """Parameters for the preprocess stage."""

    seed: int = cars.SEED
    test_share: float = TEST_FRACTION
    min_features: int = MIN_FEATURES
    # Outliers are not removed here, so feature selection is capped at this drop in R-squared.
    max_fit_loss: float = 0.02


class Experiment:
    """Runs the three stages under one folder. Each stage run writes to a new subfolder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.stages = StageRunner(spark, f"{folder}/stages")

    def _new_folder(self, stage: str) -> Folder:
        return Folder(self._spark, f"{self._folder}/{stage}-{uuid.uuid4().hex[:12]}")

    def _csv(self, name: str, folder: str | None = None) -> Table:
        folder = folder or self.stages.outputs("preprocess")["folder"]
        return Table(self._spark, f"{folder}/{name}", "csv")

    def preprocess(
        self, archive_df: DataFrame, params: PreprocessParams = PreprocessParams()
    ) -> Record:
        """Parse, encode and split the CSV exports, then select features on the training set."""
        fingerprint = collect_single_record(
            archive_df.agg(content_hash(["file_id", "csv_text"]).alias("content"))
        )
        action = partial(self._preprocess, archive_df, params)
        return self.stages.run("preprocess", {**fingerprint, **asdict(params)}, action)

    def _preprocess(self, archive_df: DataFrame, params: PreprocessParams) -> Record:
        out_folder = self._new_folder("preprocess")
        column_types = cars.LISTING_TYPES
        parsed_df = csv_exports.parse_lines(
            csv_exports.extract_archive_lines(archive_df, column_types), column_types
        )
        listings_df = materialize(
            csv_exports.select_valid_rows(parsed_df, column_types)
        )
        numerics_not_null = all_of(map(F.isnotnull, cars.NUMERIC_FIELDS))
        valid_df = listings_df.filter(numerics_not_null)

        vocabulary = encoding.fit_vocabulary(valid_df, cars.ONE_HOT_FIELDS)
        indicators = encoding.get_indicator_mapping(vocabulary, cars.ONE_HOT_FIELDS)
        candidate_design = Design([*_NUMERIC_FEATURES, *indicators], indicators)
        fold = hashed_fold(_KEY_COLUMNS, params.seed, params.test_share)
        derived_columns = base_features(cars.LISTING_SERVICE_LEVELS) | {
            "split": split_name(fold)
        }
        valid_df = valid_df.withColumns(derived_columns)
        encoded_df = candidate_design.encode(valid_df).select(
            *_KEY_COLUMNS, *candidate_design.columns, cars.LABEL, "split"
        )

        moments = candidate_design.moments(encoded_df, cars.LABEL, fold)
        elimination = run_recursive_elimination(
            moments, candidate_design.features, cars.LABEL, params.min_features
        )
        features = elimination.selected(params.max_fit_loss)
        selected_design = candidate_design.only(features)
        selected_df = selected_design.encode(valid_df)
        datasets = {"preprocessed": encoded_df}
        for split in ("train", "test"):
            split_df = selected_df.filter(F.col("split") == split)
            datasets[split] = split_df.select(
                *_KEY_COLUMNS, *selected_design.columns, cars.LABEL
            )
        quarantine_table = Table(self._spark, f"{out_folder.path}/set_aside")
        run_concurrently(
            self._spark,
            partial(quarantine_table.replace, listings_df.filter(~numerics_not_null)),
            *(
                partial(self._csv(name, out_folder.path).replace, df)
                for name, df in datasets.items()
            ),
        )
        moments_by_split = {"train": moments.train(), "test": moments.test}
        label_stats = {
            name: m.describe(cars.LABEL) for name, m in moments_by_split.items()
        }
        out_folder.create_text("selected_features.txt", "\n".join(features) + "\n")
        out_folder.create_text("label_statistics.json", to_json(label_stats))
        vocabularies = {
            "preprocessed": indicators,
            "selected": selected_design.indicators,
        }
        out_folder.create_text("indicators.json", to_json(vocabularies))
        return {
            "folder": out_folder.path,
            "candidates": asdict(candidate_design),
            "selected": asdict(selected_design),
        }

    def _design(self, name: str = "selected") -> Design:
        return Design(**self.stages.outputs("preprocess")[name])

    def preprocessed_rows(self) -> DataFrame:
        """Read the preprocessed rows, listing active one-hot indicators as 'field=value'."""
        active_indicators = (
            self._design("candidates").set_indicators().alias("indicators")
        )
        df = self._csv("preprocessed").read()
        return df.select(
            *_KEY_COLUMNS, *_NUMERIC_FEATURES, active_indicators, cars.LABEL, "split"
        )

    def train(self) -> Record:
        """Fit the model on the training set and save it with its training metrics."""
        inputs = {"files": self.stages.outputs("preprocess")["folder"]}
        return self.stages.run("train", inputs, self._train)

    def _train(self) -> Record:
        out_folder = self._new_folder("train")
        train_df = self._csv("train").read()
        design = self._design()
        moments = design.moments(train_df, cars.LABEL, F.lit(0)).train()
        model = LinearModel(0.0, ())
        if moments.count:
            model = fit_least_squares(
                moments, design.features, cars.LABEL, standardized=True
            )
        out_folder.create_text("model.json", to_json(model_to_record(model)))
        out_folder.create_text(
            "train_metrics.json", to_json(_evaluate_model(train_df, design, model))
        )
        return {"folder": out_folder.path}

    def model(self) -> LinearModel:
        """Load the model saved by the train stage."""
        model_folder = Folder(self._spark, self.stages.outputs("train")["folder"])
        return model_from_record(model_folder.read_json("model.json"))

    def evaluate(self, folds: int = 5) -> Record:
        """Evaluate the saved model on the test set, and cross-validate within that set."""
        inputs = {"model": self.stages.outputs("train")["folder"], "folds": folds}
        return self.stages.run("evaluate", inputs, partial(self._evaluate, folds))

    def _evaluate(self, folds: int) -> Record:
        out_folder = self._new_folder("evaluate")
        test_df = self._csv("test").read()
        design = self._design()
        fold = hashed_fold(_KEY_COLUMNS, cars.SEED, test_share=0, folds=folds)
        test_metrics, moments = run_concurrently(
            self._spark,
            partial(_evaluate_model, test_df, design, self.model()),
            partial(design.moments, test_df, cars.LABEL, fold),
        )
        cv_metrics = cross_validate(moments, design.features, cars.LABEL).summary()
        metrics = {"test": test_metrics, "cross_validation": cv_metrics}
        out_folder.create_text("test_metrics.json", to_json(metrics))
        out_folder.create_text("evaluation_report.txt", _format_report(metrics))
        return {"folder": out_folder.path, **metrics}

    def predictions(self) -> DataFrame:
        """Return the saved model's predicted prices for the training and test sets."""
        train_df, test_df = (
            self._csv(split).read().withColumn("split", F.lit(split))
            for split in ("train", "test")
        )
        predicted_price = self._design().price(self.model()).alias("predicted_price")
        return train_df.union(test_df).select(
            *_KEY_COLUMNS, "split", cars.LABEL, predicted_price
        )


def _evaluate_model(rows: DataFrame, design: Design, model: LinearModel) -> Record:
    return collect_single_record(
        compute_error_metrics(compute_residuals(rows, cars.LABEL, design.price(model)))
    )


def _format_report(sections: dict[str, Record]) -> str:
    lines = []
    for title, metrics in sections.items():
        lines += [
            f"[{title}]",
            *(f"{name:<16}{value}" for name, value in metrics.items()),
            "",
        ]
    return "\n".join(lines)


def offline_preprocess(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = cars.SEED,
) -> DataFrame:
    """Convert the CSV exports into encoded train and test files and a list of selected features."""
    experiment = Experiment(spark, resolve_output_dir(spark, "offline", out_dir))
    experiment.preprocess(
        read_table(spark, data_dir, "listing_files"), PreprocessParams(seed)
    )
    return experiment.preprocessed_rows()


def offline_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = cars.SEED,
    stages: Sequence[str] = ("preprocess", "train", "evaluate"),
) -> DataFrame:
    """Run the preprocess, train and evaluate stages, skipping those with unchanged inputs.

    Downstream ``stages`` can run on their own once ``out_dir`` contains the upstream output files.
    """
    experiment = Experiment(spark, resolve_output_dir(spark, "offline", out_dir))

    def preprocess() -> Record:
        return experiment.preprocess(
            read_table(spark, data_dir, "listing_files"), PreprocessParams(seed)
        )

    actions = {
        "preprocess": preprocess,
        "train": experiment.train,
        "evaluate": experiment.evaluate,
    }
    for stage in stages:
        actions[stage]()
    return experiment.predictions()
