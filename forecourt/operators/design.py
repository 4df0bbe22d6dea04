"""Design matrix with index-encoded one-hot indicators instead of one column per indicator.

Free-text fields have unbounded cardinality, but a row has at most one active indicator per field.
Each field is therefore stored as an ordinal: the 1-based index of its active indicator, or 0 for
none. Row size, plan size and per-row cost are then independent of the number of categories.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import create_local_df
from forecourt.functions.columns import total
from forecourt.operators.joins import Lookup
from forecourt.operators.linear import LinearModel, get_feature_columns
from forecourt.operators.moments import (
    FoldMoments,
    Moments,
    filter_complete_rows,
    compute_fold_moments,
)
from forecourt.session import run_concurrently

# Fields with up to this many categories use an array literal lookup; larger ones use a join.
_SHORT_LIST_LIMIT = 64


def _ordinal(source: str) -> str:
    return f"{source}_ordinal"


def _active_indicator_value(values: Sequence | np.ndarray, source: str) -> Column:
    """Return the entry of ``values`` for the field's active indicator, or null if there is none."""
    return F.get(F.lit(values), F.col(_ordinal(source)) - 1)


@dataclass(frozen=True)
class Design:
    """Ordered model ``features``. Those in ``indicators`` (name -> (field, category)) come last."""

    features: Sequence[str]
    indicators: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @cached_property
    def plain(self) -> list[str]:
        """The non-indicator features, each stored in its own column."""
        return [name for name in self.features if name not in self.indicators]

    @cached_property
    def _by_field(self) -> dict[str, list[str]]:
        names_by_field = defaultdict(list)
        for name in self.features[len(self.plain) :]:
            names_by_field[self.indicators[name][0]].append(name)
        return names_by_field

    @property
    def columns(self) -> list[str]:
        """The non-indicator feature columns, followed by one ordinal column per field."""
        return [*self.plain, *map(_ordinal, self._by_field)]

    def only(self, features: Sequence[str]) -> "Design":
        """Return a design restricted to the given features."""
        selected = [name for name in features if name in self.indicators]
        return Design(
            list(features), {name: self.indicators[name] for name in selected}
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add an ordinal column per categorical field. Unseen categories and nulls map to 0."""
        for source, names in self._by_field.items():
            categories = [self.indicators[name][1] for name in names]
            ordinal_col = _ordinal(source)
            if len(categories) <= _SHORT_LIST_LIMIT:
                ordinal = F.array_position(F.lit(categories), F.col(source)).cast("int")
            else:
                schema = f"{ordinal_col} int, {source} string"
                lookup_df = create_local_df(
                    df.sparkSession, enumerate(categories, start=1), schema
                )
                df = Lookup(lookup_df).attach_to(df, [source])
                ordinal = F.col(ordinal_col)
            df = df.withColumn(ordinal_col, F.zeroifnull(ordinal))
        return df

    def values(self) -> Column:
        """Return a row's features as a dense array of doubles, with a 0 or 1 per indicator."""
        blocks = [F.array(*(F.col(name).cast("double") for name in self.plain))]
        for source, names in self._by_field.items():
            ordinal = F.col(_ordinal(source))
            zeros = F.array_repeat(F.lit(0.0), len(names) - 1)
            position = F.greatest(ordinal, F.lit(1))
            blocks.append(F.array_insert(zeros, position, (ordinal > 0).cast("double")))
        return F.concat(*blocks)

    def set_indicators(self) -> Column:
        """Return a row's active indicators as an array of 'field=category' labels."""
        labels = [
            _active_indicator_value(
                ["=".join(self.indicators[name]) for name in names], source
            )
            for source, names in self._by_field.items()
        ]
        return F.array_compact(F.array(*labels).cast("array<string>"))

    def contributions(self, model: LinearModel) -> dict[str, Column]:
        """Return the contribution over the intercept per non-indicator feature and per field."""
        terms = {term.feature: term for term in model.terms}
        feature_cols = get_feature_columns(self.plain)
        contributions = {
            name: terms[name].contribution(feature_cols) for name in self.plain
        }
        for source, names in self._by_field.items():
            slopes = np.array([terms[name].slope for name in names])
            mean_effect = float(slopes @ [terms[name].mean for name in names])
            contributions[source] = (
                F.zeroifnull(_active_indicator_value(slopes, source)) - mean_effect
            )
        return contributions

    def price(self, model: LinearModel) -> Column:
        """Return the predicted price for a model of these features or an intercept-only model."""
        return model.intercept + total(
            self.contributions(model).values() if model.terms else ()
        )

    def moments(self, df: DataFrame, label: str, fold: Column) -> FoldMoments:
        """Compute the per-fold moments of the features and label, as ``compute_fold_moments`` does.

        Indicator moments are derived from counts and sums per pair of categories.
        """
        numeric_cols = [*self.plain, label]
        if not self.indicators:
            return compute_fold_moments(df, numeric_cols, fold)
        numeric_moments, pair_sums = run_concurrently(
            df.sparkSession,
            lambda: compute_fold_moments(df, numeric_cols, fold),
            lambda: self._pair_sums(
                filter_complete_rows(df, numeric_cols), numeric_cols, fold
            ).toArrow(),
        )
        names = self.features[len(self.plain) :]
        fold_field = pc.field("fold")
        return FoldMoments(
            {
                k: _add_indicator_moments(m, names, pair_sums.filter(fold_field == k))
                for k, m in numeric_moments.folds.items()
            },
            _add_indicator_moments(
                numeric_moments.test, names, pair_sums.filter(fold_field.is_null())
            ),
        )

    def _pair_sums(
        self, df: DataFrame, numeric_cols: Sequence[str], fold: Column
    ) -> DataFrame:
        """Aggregate co-occurrence counts and sums per fold and indicator pair, including self-pairs."""
        indices, offset = [], 0
        for source, names in self._by_field.items():
            ordinal = F.col(_ordinal(source))
            indices.append(F.when(ordinal > 0, ordinal - 1 + offset))
            offset += len(names)
        pairs = [
            F.struct(left.alias("one"), right.alias("other"))
            for left, right in combinations_with_replacement(indices, 2)
        ]
        sums = [F.sum(F.col(name).cast("double")).alias(name) for name in numeric_cols]
        return (
            df.withColumn("fold", fold)
            .groupBy("fold", *map(_ordinal, self._by_field))
            .agg(F.count("*").alias("rows"), *sums)
            .select("*", F.inline(F.array(*pairs)))
            .dropna(subset=["one", "other"])
            .groupBy("fold", "one", "other")
            .agg(F.sum("rows").alias("rows"), *sums)
        )


def _add_indicator_moments(
    moments: Moments, indicators: Sequence[str], pair_sums: pa.Table
) -> Moments:
    """Extend the moments of the numeric columns with those of the indicators."""
    columns = (*moments.columns, *indicators)
    if not moments.count:
        return Moments.empty(columns)
    left = pair_sums["one"].to_numpy()
    right = pair_sums["other"].to_numpy()
    cooccurrence = np.zeros((len(indicators), len(indicators)))
    cooccurrence[left, right] = cooccurrence[right, left] = pair_sums["rows"].to_numpy()
    counts = cooccurrence.diagonal()
    is_diagonal = left == right
    sums = np.zeros((len(indicators), len(moments.columns)))
    sums[left[is_diagonal]] = np.column_stack(
        [pair_sums[name].to_numpy() for name in moments.columns]
    )[is_diagonal]

    proportions = counts / moments.count
    cross_scatter = sums - np.outer(counts, moments.mean)
    return Moments(
        columns,
        moments.count,
        np.append(moments.mean, proportions),
        np.block(
            [
                [moments.scatter, cross_scatter.T],
                [cross_scatter, cooccurrence - np.outer(counts, proportions)],
            ]
        ),
        np.append(moments.low, proportions == 1),
        np.append(moments.high, proportions > 0),
    )
