import json
import re
from pathlib import Path

import pytest

from forecourt.plans import explanation, scoring, streams
from forecourt.sources.catalog import EmptySourceError
from forecourt.sources.tables import Table
from tests.support import NAN, add_rows, at, index_by_key, physical_plan, collect_rows

CAR = {
    "make_year": 2015,
    "mileage_kmpl": 17.0,
    "engine_cc": 1500,
    "fuel_type": "Petrol",
    "owner_count": 1,
    "brand": "Kia",
    "transmission": "Manual",
    "color": "Red",
    "service_history": None,
    "accidents_reported": 1,
    "insurance_valid": "Yes",
}
ERRORS = ["brand", "make_year", "mileage_kmpl"]
# Each case is (overrides to CAR, expected confidence, expected errors and warnings).
CASES = [
    ({}, 0.8, []),
    ({"make_year": 2020}, 0.9, []),
    ({"make_year": 2005, "brand": "BMW"}, 0.8, []),
    ({"make_year": 2004, "brand": "BMW"}, 0.6, ["old_luxury"]),
    ({"make_year": 1995, "accidents_reported": 3}, 0.6, []),
    ({"make_year": 1994, "accidents_reported": 6}, 0.5, ["very_old", "many_accidents"]),
    ({"make_year": 2024, "brand": "Honda", "accidents_reported": 0}, 0.95, []),
    ({"engine_cc": 1000}, 0.8, []),
    ({"engine_cc": 999}, 0.7, []),
    ({"engine_cc": 100000}, 0.8, []),
    ({"make_year": 1899, "mileage_kmpl": NAN, "brand": "kia"}, 0, ERRORS),
]


@pytest.fixture
def submitted(tmp_path):
    """Write the test cases and a model that predicts a price equal to `engine_cc`."""
    model = {"model_id": 7, "model_name": "m", "created_at": at(), "intercept": 0}
    add_rows(tmp_path, "price_models", [model])
    term = {"feature": "engine_cc", "coef": 1, "feature_mean": 0, "feature_std": 0}
    add_rows(tmp_path, "model_terms", [{"model_id": 7, "term_no": 1, **term}])
    rows = [
        {"row_id": i, "batch_id": i % 2, **CAR, **case[0]}
        for i, case in enumerate(CASES)
    ]
    return add_rows(tmp_path, "batch_cars", rows)


def test_confidence_at_rule_boundaries(spark, submitted, out):
    for _ in range(2):
        actual = index_by_key(
            scoring.batch_score_cars(spark, submitted, out), "row_id", "confidence"
        )
        assert actual == {i: confidence for i, (_, confidence, _) in enumerate(CASES)}
    assert {
        row["model_id"] for row in collect_rows(Table(spark, f"{out}/scores").read())
    } == {7}
    assert index_by_key(
        Table(spark, f"{out}/failed_cars").read(), "row_id", "errors"
    ) == {10: ERRORS}


def test_validation_separates_accepted_from_rejected_cars(spark, submitted, out):
    results = index_by_key(scoring.validate_cars(spark, submitted, out), "row_id")
    for i, (_, _, expected_issues) in enumerate(CASES):
        assert results[i]["errors"] + results[i]["warnings"] == expected_issues
    assert Table(spark, f"{out}/accepted").read().count() == 10
    assert index_by_key(Table(spark, f"{out}/rejected").read(), "brand", "errors") == {
        "kia": ERRORS
    }


def test_pricing_plan_has_no_shuffle_or_python_udfs(spark, submitted):
    plan = physical_plan(scoring.price_insights(spark, submitted))
    assert not [
        operator for operator in ("Exchange", "Python", "Arrow") if operator in plan
    ]


def test_each_response_is_one_json_document(spark, submitted, out):
    scoring.batch_responses(spark, submitted, out)
    files = Path(out).glob("responses/data/*/part-*")
    lines = [line for file in files for line in file.read_text().strip().splitlines()]
    documents = {document["batch_id"]: document for document in map(json.loads, lines)}
    assert (len(lines), documents[0]["failed"], documents[0]["model"]["model_id"]) == (
        2,
        1,
        7,
    )
    last_prediction = documents[0]["predictions"][-1]
    assert (
        last_prediction["batch_index"],
        last_prediction["validation"]["errors"],
    ) == (5, ERRORS)
    assert documents[1]["predictions"][0]["preprocessing"]["car_age"] == 5


def test_large_batch_is_serialized_in_blocks_and_written_in_order(
    spark, submitted, out, many_partitions, monkeypatch
):
    def stage_and_capture_plan(table, rows):
        plans.append(physical_plan(rows))
        return original_stage(table, rows)

    plans = []
    original_stage = Table.stage
    row_ids = range(100, 700)
    monkeypatch.setattr(Table, "stage", stage_and_capture_plan)
    rows = [
        {"row_id": i, "batch_id": 2, **CAR, "brand": "Kia" if i % 3 else ""}
        for i in row_ids
    ]
    scoring.batch_responses(
        spark, add_rows(Path(submitted), "batch_cars", rows[::-1]), out
    )
    files = Path(out).glob("responses/data/*/part-*")
    lines = [line for file in files for line in file.read_text().strip().splitlines()]
    (response,) = (
        document for document in map(json.loads, lines) if document["batch_id"] == 2
    )
    indexed_row_ids = [
        (prediction["batch_index"], prediction["row_id"])
        for prediction in response["predictions"]
    ]
    assert indexed_row_ids == list(enumerate(row_ids))
    assert (response["total_cars"], response["successful"], response["failed"]) == (
        600,
        400,
        200,
    )
    batch_plan, block_plan = plans[0].split("Exchange hashpartitioning(batch_id", 1)
    assert not re.search("(?i)window|json", batch_plan) and "json" in block_plan.lower()


def test_batch_index_continues_across_pages(spark, submitted):
    pages_df = scoring.batch_response_pages(spark, submitted, page_size=4).filter(
        "batch_id = 0"
    )
    predictions_by_page = index_by_key(pages_df, "page_no", "predictions")
    indices = {
        n: [prediction["batch_index"] for prediction in page]
        for n, page in predictions_by_page.items()
    }
    assert indices == {0: [0, 1, 2, 3], 1: [4, 5]}


def test_scoring_raises_without_stored_model(spark, tmp_path):
    for table in ("batch_cars", "price_models", "model_terms"):
        add_rows(tmp_path, table, [])
    with pytest.raises(EmptySourceError, match="no stored model"):
        scoring.batch_score_cars(spark, str(tmp_path))


def test_malformed_requests_are_quarantined_with_raw_body(spark, tmp_path, out):
    # Synthetic request bodies; the last three are intentionally malformed.
    bodies = [
        '{"brand": "Ford", "brand": "Kia", "Color": "Red", "engine_cc": 9223372036854775807}',
        '{"mileage_kmpl": NaN}',
        '{"brand": "Kia"} and more',
        '{"brand": "Ki',
    ]
    rows = [
        {"request_id": i, "received_at": at(), "endpoint": "predict", "body_json": body}
        for i, body in enumerate(bodies)
    ]
    data_dir = add_rows(tmp_path, "score_requests", rows * 2)
    (car,) = collect_rows(scoring.parse_score_requests(spark, data_dir, out))
    assert (car["brand"], car["color"], car["engine_cc"]) == ("Kia", None, 2**63 - 1)
    quarantined = index_by_key(
        Table(spark, f"{out}/quarantine").read(), "body_json", "rejection"
    )
    assert quarantined == dict.fromkeys(bodies[1:], "malformed_body")


def test_request_parsing_handles_json_edge_cases(spark, submitted):
    # Synthetic request bodies; the first four are intentionally malformed.
    car_json = json.dumps(CAR)
    requests = [
        ("predict", car_json + '],"x":[1'),
        ("predict_batch", '{"cars":[' + car_json + ']}],"x":[1'),
        ("predict", f"{car_json},{car_json}"),
        ("predict", car_json.replace("1500", "01500")),
        ("predict_batch", '{"cars":[' + car_json + ',{"brand":{"a":1,"a":2}}]}'),
        ("predict", car_json.replace("1500", "9007199254740993.0")),
        (
            "predict",
            car_json.replace("2015", "2018.00000000000000001").replace(
                "1500", "1e-400"
            ),
        ),
        (
            "predict",
            '{"cars" : 5, "brand": ":\\": 7", "engine_cc"\n: "15e2", "make_year": [2018]}',
        ),
        ("predict", '{"brand": 5, "engine_cc": ":15", "make_year": true}'),
    ]
    rows = [
        {"request_id": i, "received_at": at(), "endpoint": endpoint, "body_json": body}
        for i, (endpoint, body) in enumerate(requests)
    ]
    data_dir = add_rows(Path(submitted), "score_requests", rows)
    parsed_df = scoring.parse_score_requests(spark, data_dir).orderBy(
        "request_id", "batch_index"
    )
    assert parsed_df.select(
        "request_id", "brand", "make_year", "engine_cc"
    ).collect() == [
        (4, "Kia", 2015, 1500),
        (4, None, None, None),
        (5, "Kia", 2015, 9007199254740993),
        (6, "Kia", None, None),
        (7, ':": 7', None, 1500),
        (8, None, None, None),
    ]
    scored_df = streams.stream_score_requests(spark, data_dir).orderBy(
        "request_id", "batch_index"
    )
    assert [row["status"] for row in collect_rows(scored_df)] == [
        *["rejected"] * 4,
        "ok",
        *["error"] * 5,
    ]


def test_written_contributions_sum_to_predicted_price(spark, awkward, out):
    top_contributions_df = explanation.row_contributions(spark, awkward, out).filter(
        "place = 1"
    )
    written_rows = collect_rows(Table(spark, f"{out}/contributions", "csv").read())
    totals = {row.pop("car_id"): sum(row.values()) for row in written_rows}
    assert totals == pytest.approx(
        index_by_key(top_contributions_df, "car_id", "predicted_price")
    )
