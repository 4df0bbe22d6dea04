"""Train several Spark ML regressors on the same data, then stack and rank them."""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product, zip_longest
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from forecourt.frames import cached, collect_records
from forecourt.operators.evaluation import compute_error_metrics, compute_residuals
from forecourt.operators.linear import (
    LinearModel,
    fit_non_negative_least_squares,
    get_feature_columns,
)
from forecourt.operators.moments import compute_table_moments
from forecourt.operators.profiling import cells
from forecourt.session import run_concurrently

PREDICTION = "prediction"
ENSEMBLE = "stacked_ensemble"

_ESTIMATORS = {
    "linear": LinearRegression,
    "decision_tree": DecisionTreeRegressor,
    "random_forest": RandomForestRegressor,
    "boosted_trees": GBTRegressor,
}


class Candidate(NamedTuple):
    """A regressor family and its Spark ML hyperparameters."""

    family: str
    settings: Mapping[str, Any]

    def fit(
        self, name: str, train_df: DataFrame, label_col: str, seed: int
    ) -> Transformer:
        """Fit a model that writes its predictions to the column ``name``."""
        estimator = _ESTIMATORS[self.family](
            labelCol=label_col, predictionCol=name, **self.settings
        )
        if estimator.hasParam("seed"):
            estimator.setSeed(seed)
        return estimator.fit(train_df)


STANDARD_CANDIDATES = {
    "linear": Candidate("linear", {"regParam": 0.0}),
    "ridge": Candidate("linear", {"regParam": 10.0, "elasticNetParam": 0.0}),
    "lasso": Candidate("linear", {"regParam": 10.0, "elasticNetParam": 1.0}),
    "decision_tree": Candidate(
        "decision_tree", {"maxDepth": 8, "minInstancesPerNode": 10}
    ),
    "random_forest": Candidate("random_forest", {"numTrees": 20, "maxDepth": 7}),
    "boosted_trees": Candidate(
        "boosted_trees", {"maxIter": 12, "maxDepth": 4, "stepSize": 0.25}
    ),
}

SEARCH_SPACE = {
    "linear": {"regParam": (0.5, 5.0, 50.0), "elasticNetParam": (0.1, 0.9)},
    "decision_tree": {"maxDepth": (6, 8, 10), "minInstancesPerNode": (5, 25)},
    "random_forest": {
        "numTrees": (15, 25),
        "maxDepth": (6, 8),
        "featureSubsetStrategy": ("onethird", "0.6"),
    },
    "boosted_trees": {"maxIter": (12, 16), "maxDepth": (3, 4), "stepSize": (0.15, 0.3)},
}


def search_candidates(count: int, seed: int) -> dict[str, Candidate]:
    """Sample up to ``count`` candidates from ``SEARCH_SPACE``, round-robin across families."""
    rng = random.Random(seed)

    def sample_family(family: str) -> Iterator[tuple[str, Candidate]]:
        space = SEARCH_SPACE[family]
        grid = list(product(*space.values()))
        for index, values in enumerate(rng.sample(grid, len(grid)), start=1):
            yield f"{family}_{index}", Candidate(
                family, dict(zip(space, values, strict=True))
            )

    interleaved = [
        sample
        for batch in zip_longest(*map(sample_family, SEARCH_SPACE))
        for sample in batch
        if sample
    ]
    return dict(interleaved[:count])


class LeaderboardEntry(NamedTuple):
    """A candidate's error metrics on held-out data and its rank by RMSE."""

    candidate: str
    rmse: float | None
    mae: float | None
    r2: float | None
    place: int


@dataclass(frozen=True)
class Contest:
    """Fitted candidate models by name and, after stacking, their linear ensemble."""

    assembler: VectorAssembler
    label: str
    models: Mapping[str, Transformer]
    blend: LinearModel | None = None

    def _predictions(self, df: DataFrame) -> DataFrame:
        predictions = PipelineModel([self.assembler, *self.models.values()]).transform(
            df
        )
        return predictions.select(self.label, *self.models)

    def stacked(self, holdout_df: DataFrame) -> "Contest":
        """Stack the candidates with non-negative weights, using rows none was trained on."""
        moments = compute_table_moments(
            self._predictions(holdout_df), [*self.models, self.label]
        )
        if not moments.count:
            return self
        blend = fit_non_negative_least_squares(moments, list(self.models), self.label)
        return replace(self, blend=blend)

    def weights(self) -> dict[str, float]:
        """Return the weight of each model in the ensemble."""
        return (
            {term.feature: term.slope for term in self.blend.terms}
            if self.blend
            else {}
        )

    def standings(self, df: DataFrame) -> list[LeaderboardEntry]:
        """Rank all candidates, and the ensemble if there is one, in one pass over ``df``."""
        prediction_cols = get_feature_columns(list(self.models))
        if self.blend:
            prediction_cols[ENSEMBLE] = self.blend.price(prediction_cols)
        unpivoted = cells(
            self._predictions(df).withColumns(prediction_cols),
            list(prediction_cols),
            [self.label],
        )
        residuals = compute_residuals(unpivoted, self.label, "value", ["field"])
        scores = dict.fromkeys(prediction_cols, (None, None, None))
        for row in collect_records(compute_error_metrics(residuals, ["field"])):
            scores[row["field"]] = row["rmse"], row["mae"], row["r2"]
        ranked = sorted(
            scores, key=lambda name: (scores[name][0] is None, scores[name][0], name)
        )
        return [
            LeaderboardEntry(name, *scores[name], rank)
            for rank, name in enumerate(ranked, start=1)
        ]

    def importances(self, name: str) -> dict[str, float]:
        """Return a tree model's feature importances, or an empty dict for other models."""
        importances = getattr(self.models.get(name), "featureImportances", None)
        feature_cols = self.assembler.getInputCols()
        return (
            {}
            if importances is None
            else dict(zip(feature_cols, importances.toArray().tolist(), strict=True))
        )

    def scorer(self, name: str) -> PipelineModel:
        """Build a persistable pipeline that adds a ``prediction`` column to feature rows."""
        weights, intercept = {name: 1.0}, 0.0
        if name == ENSEMBLE:
            weights, intercept = self.weights(), self.blend.offset
        formula = " + ".join(
            [f"{intercept!r}D", *(f"{w!r}D * {m}" for m, w in weights.items())]
        )
        intermediate_cols = ", ".join([self.assembler.getOutputCol(), *weights])
        output_stage = SQLTransformer(
            statement=f"SELECT * EXCEPT ({intermediate_cols}), {formula} AS {PREDICTION} FROM __THIS__"
        )
        return PipelineModel(
            [self.assembler, *(self.models[m] for m in weights), output_stage]
        )


def train_candidates(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    candidates: Mapping[str, Candidate],
    seed: int,
) -> Contest:
    """Fit all candidates concurrently on one cached copy of the training data."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    with cached(
        assembler.transform(train_df).select("features", label_col)
    ) as assembled_df:
        if not assembled_df.count():
            raise ValueError("no complete rows to fit a model on")
        fit_tasks = [
            partial(candidate.fit, name, assembled_df, label_col, seed)
            for name, candidate in candidates.items()
        ]
        models = run_concurrently(train_df.sparkSession, *fit_tasks)
    return Contest(assembler, label_col, dict(zip(candidates, models, strict=True)))
