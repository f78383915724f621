from __future__ import annotations

import csv
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from tasteloom.functions import features, parsing, vectors
from tasteloom.functions.draws import random_int, random_vector


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, sql_type: str, cases: dict) -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {sql_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_cases


def test_age_group_handles_boundaries_and_out_of_range_values(check):
    boundaries = {
        5: "child",
        12: "child",
        13: "teen",
        18: "teen",
        19: "young",
        30: "young",
        31: "normal",
        45: "normal",
    }
    boundaries |= {
        46: "middle",
        60: "middle",
        61: "elder",
        80: "elder",
        81: "top",
        100: "top",
    }
    check(
        features.age_group,
        "int",
        boundaries | dict.fromkeys([None, -5, 0, 4, 101, 1030], "FILL_NAN"),
    )


def test_credit_count_matches_separators_even_inside_words(check):
    cases = {
        "FILL_NAN": 0,
        "": 1,
        "Solo": 1,
        "A/B;C": 3,
        "A & B and C": 3,
        "Brandy": 2,
        "AND": 1,
        "a\\b|c": 3,
    }
    check(features.credit_count, "string", cases)
    check(
        lambda credit: features.credit_count(credit, [" and "]),
        "string",
        {"Brandy and A/B": 2},
    )


def test_recording_year_applies_century_pivot_and_tolerates_malformed_isrc(check):
    cases = {
        "USA011700001": 2017,
        "NAA011800001": 1918,
        "ZZA010000001": 2000,
        "USA01-1": -1,
        "USA011": -1,
        None: -1,
    }
    check(features.recording_year, "string", cases)
    check(
        lambda isrc: features.recording_year(isrc, pivot=30),
        "string",
        {"NAA011800001": 2018},
    )


def test_numbers_are_parsed_strictly(check):
    malformed = dict.fromkeys(["+1", " 1", "1\n", "", "-", "٣", "0x1", "1d"])
    integers = {"-007": -7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.0": None}
    check(parsing.parse_integer, "string", malformed | integers)
    check(
        parsing.parse_double,
        "string",
        malformed | {"-1.5e2": -150.0, "3": 3.0, "1e999": None, "NaN": None},
    )


def test_parse_day_accepts_only_valid_dates(check):
    valid = {
        "20200229": date(2020, 2, 29),
        "00010101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
    }
    check(
        parsing.parse_day,
        "string",
        valid | dict.fromkeys(["20190229", "00000101", "202001011", "2020-1-1", None]),
    )


def test_csv_fields_round_trips_csv_writer_output(check):
    rng = random.Random(1)
    cases = dict.fromkeys(['a,"b', 'a"b,c', '"a"b', ' "a"'])
    for _ in range(300):
        fields = [
            "".join(rng.choices('a",\\ é歌', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        cases[line.getvalue()] = fields
    check(parsing.csv_fields, "string", cases)


def test_dot_product_is_independent_of_size_hint(spark):
    pairs = spark.createDataFrame(
        [([1.0, 2.0], [3.0, 4.0]), ([1.0, 2.0], None)],
        "a array<double>, b array<double>",
    )
    products = pairs.select([vectors.dot("a", "b", size) for size in (None, 1, 2, 3)])
    assert [set(row) for row in products.collect()] == [{11.0}, {None}]


def test_sigmoid_and_softplus_are_numerically_stable(check):
    check(vectors.sigmoid, "double", {-1e6: 0.0, 0.0: 0.5, 1e6: 1.0})
    check(vectors.softplus, "double", {-1e6: 0.0, 0.0: math.log(2), 1e6: 1e6})


def test_random_values_are_uniform_and_independent_of_partitioning(spark):
    def collect_samples(num_partitions: int) -> list:
        df = spark.range(2000, numPartitions=num_partitions)
        return df.select(
            random_int(4, 1, "id"), random_vector(3, 0.0, 0.125, 1, "id")
        ).collect()

    rows = collect_samples(1)
    assert rows == collect_samples(5)
    assert all(
        420 < sum(row[0] == outcome for row in rows) < 580 for outcome in range(4)
    )
    values = [value for row in rows for value in row[1]]
    assert 0 <= min(values) and max(values) < 0.125 and len(set(values)) == len(values)
    assert sum(values) / len(values) == pytest.approx(0.0625, abs=0.002)
