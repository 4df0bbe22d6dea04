"""Small input tables that cover edge cases.

All rows are synthetic, and the malformed CSV and JSON is intentional. The tables contain
nulls, NaN, infinities, ties, boundary values, negative ids, duplicate rows and one heavily
skewed key.
"""

import csv
import io
import json
import random
from pathlib import Path

from forecourt import cars
from forecourt.operators.alert_rules import GAUGE_RULES
from forecourt.sources.catalog import TABLE_TYPES
from tests.support import INF, NAN, add_rows, at

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "toyota",
    "Grün",
    "Grün",
    "銀色",
    "金色",
    "a,b",
    'x"y',
    "😀",
    "￮",
]
_EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -0.0]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def sometimes(self, default, edge_cases, rate=0.05):
        return self.pick(edge_cases) if self.chance.random() < rate else default

    def ids(self, count: int) -> list[int]:
        return self.chance.sample(range(-count, 3 * count), count)

    def redelivered(self, rows: list) -> list:
        rows = rows + self.chance.sample(rows, len(rows) // 10) + [rows[0]] * 20
        return self.chance.sample(rows, len(rows))

    def car(self, rate: float = 0.03) -> dict:
        year = self.chance.randint(1992, 2024)
        mileage = self.chance.randint(40, 100) / 4
        price = round(
            900 * (year - 1985) - 200 * mileage + self.chance.gauss(0, 1500), 2
        )
        numeric_fields = {
            "make_year": (year, [None, 1899, 1900, 2025, 2026, -5]),
            "mileage_kmpl": (mileage, [*_EDGE_CASE_DOUBLES, 100000.0, 1e9]),
            "engine_cc": (self.chance.randint(8, 40) * 100, [None, 0, -1, 100001]),
            "owner_count": (self.chance.randint(1, 4), [None, 100, 101]),
            "price_usd": (price, [*_EDGE_CASE_DOUBLES, -1.0, 1000.0, 100000.0, 1e8]),
            "accidents_reported": (
                self.pick([0, 0, 1, 2, 3, 4, 6]),
                [None, -1, 10, 11],
            ),
        }
        service_levels = [*cars.LISTING_SERVICE_LEVELS, *cars.REQUEST_SERVICE_LEVELS]
        categories = {**cars.ACCEPTED_VALUES, "service_history": service_levels}
        fields = numeric_fields | {
            name: (self.pick(values), _EDGE_CASE_STRINGS)
            for name, values in categories.items()
        }
        return {
            name: self.sometimes(default, edge_cases, rate)
            for name, (default, edge_cases) in fields.items()
        }

    def features(self, flag_type: type, shift: int = 0) -> dict:
        car = self.car(rate=0)
        row = {
            name: flag_type(car[field] == value)
            for name, (field, value) in cars.ONE_HOT_FEATURES.items()
        }
        row |= {
            "color_red": flag_type(False),
            "mileage_kmpl": self.sometimes(
                car["mileage_kmpl"] + shift, _EDGE_CASE_DOUBLES, 0.03
            ),
            "engine_cc": self.sometimes(car["engine_cc"], [None], 0.01),
            "owner_count": self.sometimes(car["owner_count"] + shift, [None, -3], 0.02),
            "car_age": 2025 - car["make_year"],
            "has_accident": self.sometimes(
                int(car["accidents_reported"] > 0), [None, 2], 0.02
            ),
            "service_history_encoded": self.chance.randint(0, 2),
            "price_usd": self.sometimes(car["price_usd"], _EDGE_CASE_DOUBLES, 0.03),
        }
        return row

    def listings(self) -> list[dict]:
        records = [self.car() for _ in range(300)]
        records += [records[0]] * 120 + self.chance.sample(records, 40)
        hour_offsets = [-400, -168, -167.5, -36, -30, -18, -5.5, -1, 0, 3]
        return [
            {
                "listing_id": key,
                "ingested_at": at(hours=self.pick(hour_offsets)),
                **record,
            }
            for key, record in zip(self.ids(len(records)), records, strict=True)
        ]

    def export(self) -> str:
        fields = self.chance.sample(cars.LISTING_FIELDS, self.sometimes(12, [11], 0.2))
        fields += self.pick([[], ["notes"], ["brand"], ["", ""]])
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick(["\n", "\r\n"]))
        writer.writerow(
            self.pick([name, f" {name.upper()} ", f"({name})"]) for name in fields
        )
        edge_cases = [
            "2019.0",
            " 7 ",
            "1e3",
            "17,4",
            "n/a",
            " ",
            "1.5",
            "+.5e1",
            "1d",
            "0x10",
            "1e999",
        ]
        for _ in range(self.chance.randint(0, 40)):
            car = self.car()
            writer.writerow(
                self.sometimes(car.get(name), edge_cases, 0.02) for name in fields
            )
            buffer.write(
                self.sometimes("", ["\n", "\r\n", "1,2\n", " \n", "," * 30 + "\n"])
            )
        return self.pick(["", "﻿"]) + buffer.getvalue()

    def listing_files(self) -> list[dict]:
        texts = [None, "", "\n1,2", "brand", *(self.export() for _ in range(16))]
        return [
            {
                "file_id": key,
                "file_path": f"{key}.csv",
                "modified_at": at(),
                "csv_text": text,
            }
            for key, text in zip(self.ids(len(texts)), texts, strict=True)
        ]

    def car_features(self) -> list[dict]:
        return [
            {
                "car_id": key,
                "event_ts": at(days=-self.chance.randint(9, 13)),
                **self.features(bool),
            }
            for key in self.ids(400)
        ]

    def feature_updates(self) -> list[dict]:
        return [
            {
                "ingest_seq": ingest_seq,
                "car_id": self.sometimes(
                    self.chance.randint(-400, 400), [None, 7, 7, 7], 0.4
                ),
                "event_ts": self.sometimes(
                    at(days=-self.chance.randint(9, 13)), [None]
                ),
                **self.features(bool),
            }
            for ingest_seq in self.ids(300)
        ]

    def price_models(self) -> list[dict]:
        return [
            {
                "model_id": key,
                "model_name": self.pick(["a", "a", "b"]),
                "created_at": at(
                    days=-2 if key in (8, 9) else -self.chance.randint(3, 5)
                ),
                "train_status": self.pick(["SUCCESS", "SUCCESS", "success", None]),
                "intercept": self.pick([17000.0, 17500.0, 90000.0]),
            }
            for key in range(10)
        ]

    def model_terms(self) -> list[dict]:
        terms = [
            ("car_age", -8000.0, 17.0, 9.0),
            ("mileage_kmpl", -800.0, 17.5, 4.0),
            ("brand_kia", 3.0, 0.5, 0.0),
            ("brand_ford", -3.0, 0.5, 1.0),
            ("brand_Kia", 7.0, 0.25, -2.0),
            ("price_usd", 1.0, 2.0, 1.0),
            ("odd `name`.x", 0.0, 0.0, 0.0),
        ]
        columns = TABLE_TYPES["model_terms"]
        return [
            dict(zip(columns, (key, self.pick([1, 2, 3]), *term), strict=True))
            for key in (*range(1, 10), 99)
            for term in terms[: 7 if key == 9 else self.chance.randint(1, 7)]
        ]

    def batch_cars(self) -> list[dict]:
        return [
            {
                "row_id": key,
                "batch_id": self.sometimes(1, range(-9, 9), 0.2),
                **self.car(),
            }
            for key in self.ids(1400)
        ]

    def score_requests(self) -> list[dict]:
        def make_payload() -> dict:
            serializable = {
                name: v for name, v in self.car().items() if v not in (NAN, INF, -INF)
            }
            edge_cases = ["2018", 2018.0, 2018.5, True, [1], {"a": 1}, "x", 5]
            return {
                name: self.sometimes(value, edge_cases, 0.02)
                for name, value in serializable.items()
            }

        invalid_bodies = [
            None,
            "",
            "null",
            "[]",
            "7",
            '"x"',
            "{",
            "{}",
            "{} x",
            "{}{}",
            "{},{}",
            "{'a':1}",
        ]
        edge_case_batches = [
            [],
            None,
            5,
            "",
            {},
            [None],
            [make_payload(), 5],
            [make_payload(), ""],
            [[]],
            [{}],
            [{}] * 1001,
        ]
        bodies = invalid_bodies + [
            json.dumps({"cars": batch}) for batch in edge_case_batches
        ]
        requests = [
            (endpoint, body)
            for body in bodies
            for endpoint in ("predict", "predict_batch")
        ]
        requests += [
            (self.pick(["predict", "other"]), json.dumps(make_payload(), indent=1))
            for _ in range(30)
        ]
        requests += [
            (
                "predict_batch",
                json.dumps({"cars": [make_payload(), make_payload(), make_payload()]}),
            )
            for _ in range(30)
        ]
        rows = [
            {
                "request_id": key,
                "received_at": at(hours=-key),
                "endpoint": endpoint,
                "body_json": body,
            }
            for key, (endpoint, body) in zip(
                self.ids(len(requests)), requests, strict=True
            )
        ]
        return self.redelivered(rows)

    def monitored_cars(self) -> list[dict]:
        rows = []
        for key in self.ids(500):
            side = self.sometimes(self.pick(["reference", "current"]), ["Current", ""])
            row = self.features(int, shift=int(side == "current"))
            predicted_price = (row["price_usd"] or 0) + self.chance.randint(
                -20, 20
            ) * 128
            rows.append(
                {
                    "obs_id": key,
                    "side": side,
                    "observed_at": at(minutes=-self.pick([1, 59, 60, 61, 1440, 1441])),
                    "model_id": self.pick([1, 1, 1, 2]),
                    "price_usd_pred": self.sometimes(
                        predicted_price, _EDGE_CASE_DOUBLES
                    ),
                    **row,
                }
            )
        constant_fields = {"side": "current", "price_usd": 0.1, "price_usd_pred": 0.1}
        for i, row in enumerate(rows[:8]):
            row.update(constant_fields, model_id=3 if i else 4, observed_at=at(days=-3))
        rows[0].update(dict.fromkeys(cars.FEATURES), observed_at=at(days=-5))
        return rows

    def prediction_log(self) -> list[dict]:
        rows = []
        for key in self.ids(3000):
            start_minute = self.pick(
                [-60 * 24 * 30 - 10, -60 * 24 - 10, -190, -70, -70, -70, -70, -10]
            )
            event_ts = at(
                minutes=start_minute, seconds=self.chance.randrange(0, 1801, 10)
            )
            price = self.chance.randint(1, 120) * 1000.0
            rows.append(
                {
                    "event_id": key,
                    "ts": event_ts,
                    "arrived_at": event_ts
                    + (at(seconds=self.pick([-5, 600, 601])) - at()),
                    "instance_id": self.sometimes(1, [-2, 3, 4], 0.1),
                    "model_id": self.pick([1, 1, -2]),
                    "endpoint": self.pick(["predict", "predict_batch", ""]),
                    "brand": self.sometimes("Kia", _EDGE_CASE_STRINGS),
                    "fuel_type": self.sometimes("Petrol", _EDGE_CASE_STRINGS),
                    "batch_size": self.pick([None, 0, 1, 5, 1000, 1001]),
                    "predicted_price": self.sometimes(price, _EDGE_CASE_DOUBLES),
                    "confidence": self.sometimes(
                        self.pick([0.4, 0.5, 0.9, 1.0]), _EDGE_CASE_DOUBLES
                    ),
                    "latency_s": self.sometimes(
                        self.pick([0.05, 0.3, 1.0]), [NAN, 11.0, 2.0], 0.1
                    ),
                    "error_type": self.sometimes(None, ["timeout", ""], 0.2),
                }
            )
        rows[0].update(instance_id=5, error_type="timeout")
        return self.redelivered(rows)

    def metric_samples(self) -> list[dict]:
        readings = [0.0, 0.1, 0.8, 1.0, 3.0, 80.0, 85.0, 90.0, 1000.0, 50000.0, 60000.0]
        rows = []
        for metric in (*GAUGE_RULES, "UP", "service_uptime_seconds"):
            for label in ("", "/data"):
                seconds, reading = -4000, self.pick(readings)
                for _ in range(120):
                    seconds += self.sometimes(60, [1, 30, 90, 91, 120], 0.1)
                    reading = self.sometimes(reading, readings, 0.06)
                    series = {"instance_id": 1, "metric": metric, "series_label": label}
                    value = self.sometimes(reading, _EDGE_CASE_DOUBLES, 0.01)
                    rows.append({**series, "ts": at(seconds=seconds), "reading": value})
        return self.redelivered(rows)

    def drift_checks(self) -> list[dict]:
        def make_feature_test() -> dict | None:
            p_value = self.sometimes(
                self.pick([0.01, 0.05, 0.3, 0.5, 0.9]), _EDGE_CASE_DOUBLES
            )
            feature = self.sometimes(self.pick(cars.FEATURES[:8]), _EDGE_CASE_STRINGS)
            return self.sometimes({"feature": feature, "p_value": p_value}, [None])

        def make_metrics() -> dict | None:
            values = {
                m: self.sometimes(1.0, [*_EDGE_CASE_DOUBLES, 0.5], 0.2)
                for m in cars.ERROR_METRICS
            }
            return self.sometimes(values, [None])

        rows = [
            {
                "check_id": key,
                "deployment_id": self.sometimes(1, [-2, 3], 0.2),
                "checked_at": at(hours=-self.chance.randrange(-12, 760, 6)),
                "services_healthy": self.pick([True, True, False, None]),
                "missing_values": self.pick([0, 0, 3, None]),
                "feature_tests": self.sometimes(
                    [make_feature_test() for _ in range(10)], [None, []]
                ),
                "reference_metrics": make_metrics(),
                "current_metrics": make_metrics(),
            }
            for key in self.ids(300)
        ]
        return self.redelivered(rows)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    for table in TABLE_TYPES:
        add_rows(output_dir, table, getattr(generator, table)())
    return str(output_dir)
