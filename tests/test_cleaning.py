import pytest

from forecourt import cars
from forecourt.frames import create_local_df
from forecourt.operators import cleaning
from forecourt.operators.profiling import RangeRule
from forecourt.plans import cleaning as jobs
from forecourt.sources.catalog import read_table
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table
from tests.support import NAN, assert_same_rows, index_by_key, collect_rows


def test_imputes_missing_values_with_median_lowest_mode_or_constant(spark):
    values = [
        (1, "B", "Full"),
        (2, "A", None),
        (NAN, None, ""),
        (4, "A", ""),
        (5, "B", ""),
    ]
    schema = "x double, kind string, service string, no_number long, no_text string"
    df = create_local_df(spark, [(*row, None, None) for row in values], schema)
    imputer = cleaning.fit_fill_values(
        df, ["x", "no_number"], ["kind", "service", "no_text"], {"service": "None"}
    )
    assert imputer.numbers == {"x": 3.0, "no_number": None}
    assert imputer.texts == {"kind": "A", "service": "None", "no_text": "Unknown"}
    assert index_by_key(imputer.apply(df), "x", "filled_cells") == {
        1: 2,
        2: 3,
        3: 4,
        4: 2,
        5: 2,
    }


def test_imputation_is_idempotent(spark, awkward):
    imputed_df = jobs.fill_missing_values(spark, awkward).drop("filled_cells")
    imputer = cleaning.fit_fill_values(
        imputed_df, cars.NUMERIC_FIELDS, cars.TEXT_FIELDS, {}
    )
    assert_same_rows(imputer.apply(imputed_df).drop("filled_cells"), imputed_df)


def test_sequential_iqr_bounds_are_fitted_on_remaining_rows(spark):
    values = [(1, 10), (1, 10), (1, 10), (1, 10), (1, 11), (99, 50)]
    df = create_local_df(spark, values, "a long, b long")
    assert cleaning.fit_fences_in_turn(df, ["a", "b"])[1] == ("b", 10, 10, 10, 10)
    assert cleaning.fit_fences(df, ["a", "b"])[1] == ("b", 10, 10.75, 8.875, 11.875)


@pytest.mark.parametrize("method", cleaning.OUTLIER_METHODS)
def test_cleaning_rules_apply_to_arbitrary_schema(spark, method):
    sizes = [*range(-3, 20), 5, 5, None, 300, -100]
    df = create_local_df(spark, list(enumerate(sizes)), "id long, size long")
    business_rules = {"positive": RangeRule("size", lambda size: size > 0)}
    rules = cleaning.CleaningRules(
        "id", ["size"], [], business_rules=business_rules, outliers=method
    )
    fitted = cleaning.fit_cleaning(df, rules)
    assert sorted(index_by_key(fitted.rows(), "size")) == list(range(1, 20))
    assert [step.rows_after for step in fitted.steps()] == [28, 25, 23, 19]
    assert not fitted.distinct_rows.is_cached


def test_writes_cleaned_table_and_report(spark, small, out):
    cleaned_df = jobs.clean_listings(spark, small, out)
    assert_same_rows(Table(spark, f"{out}/clean_listings").read(), cleaned_df)
    report = Journal(spark, f"{out}/report").latest()
    assert report["fill_values"]["texts"]["service_history"] == "None"
    assert [bounds["field"] for bounds in report["bounds"]] == list(cars.NUMERIC_FIELDS)
    assert (
        report["steps"][0]["rows_before"]
        == read_table(spark, small, "listings").count()
    )
    assert report["steps"][-1]["rows_after"] == cleaned_df.count()


def test_writes_rows_retained_after_sequential_outlier_removal(spark, small, out):
    last_step = collect_rows(jobs.outlier_report_sequential(spark, small, out))[-1]
    retained_df = Table(spark, f"{out}/surviving_listings").read()
    assert retained_df.count() == last_step["rows_before"] - last_step["removed"]
