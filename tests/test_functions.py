"""Example-based and property-based tests for the column functions."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgelens.functions import geo, parsing, pricing, text
from tests.comparison import assert_same_rows, create_df

# Each Hypothesis example is a whole DataFrame of cases, so a few examples are enough.
spark_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
item_lists = st.lists(st.sampled_from(["a", "b", "2", ""]))

TRIANGLE = [[0.0, 0.0], [4.0, 0.0], [0.0, 4.0]]
SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
HOLE = [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0]]
RINGS_SCHEMA = "array<array<array<double>>>"


def evaluate(spark, column_fn, input_types, input_rows):
    """Apply ``column_fn`` to each input row and return the results in order."""
    schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types))
    df = create_df(spark, input_rows, schema)
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def assert_text_cases(spark, column_fn, cases):
    results = evaluate(spark, column_fn, ["string"], [(case,) for case in cases])
    assert dict(zip(cases, results)) == cases


def test_parse_currency_truncates_to_whole_dollars(spark):
    valid = {
        "$1,251.00": 1251,
        "$90.99": 90,
        "$0.50": 0,
        "$85 nightly": 85,
        "$1,,2": 12,
    }
    invalid = [
        "85",
        " $70",
        "-$20.00",
        "$-5",
        "$,5",
        "€90,00",
        "$" + "9" * 19,
        "",
        None,
    ]
    assert_text_cases(spark, parsing.parse_currency, valid | dict.fromkeys(invalid))


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid = [
        "NaN",
        "Infinity",
        "1e3",
        "1,25",
        "+1",
        ".5",
        "5.",
        " 1",
        "1\n",
        "1d",
        "-",
        None,
    ]
    valid = {"-0.25": -0.25, "007": 7}
    assert_text_cases(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_out_of_range_coordinates_parse_to_null(spark):
    assert_text_cases(spark, parsing.parse_latitude, {"-90": -90, "90.0001": None})
    assert_text_cases(spark, parsing.parse_longitude, {"180": 180, "-180.0001": None})


def test_parse_day_requires_valid_full_iso_date(spark):
    invalid = [
        "2017-02-29",
        "2016-1-05",
        "2016-01-05 ",
        "2016-01-05T1",
        "0000-01-01",
        "2016",
    ]
    cases = {"2016-02-29": date(2016, 2, 29)} | dict.fromkeys(invalid)
    assert_text_cases(spark, parsing.parse_day, cases)


def test_tokenize(spark):
    cases = {
        "Cozy loft, cozy bed.": ["cozy", "loft", "", "cozy", "bed"],
        "a b, ": ["a", "b"],
        "a !": ["a", ""],
        " a": ["", "a"],
        "": [""],
        " , ": [],
        None: None,
        "Café 2BR/1ba wi-fi İ": ["caf", "2br1ba", "wi-fi", ""],
        "one\ntwo": ["onetwo"],
    }
    assert_text_cases(spark, text.tokenize, cases)


def test_amenity_parsing(spark):
    cases = {
        '{TV,"Cable TV"}': ["tv", "cable tv"],
        "{}": [""],
        "a, ,": ["a", ""],
        ",": [],
    }
    assert_text_cases(spark, text.parse_amenities, cases)
    assert_text_cases(
        spark, text.amenity_set, {"{Dog(s),,Dogs}": ["dogs"], "{}": [], None: None}
    )


@spark_test_settings
@given(texts=st.lists(st.text("aZ9-, ,\t\né!K", min_size=1), min_size=60))
def test_text_normalisation_matches_per_token_reference(spark, texts):
    def reference_tokenize(value, separators):
        tokens = re.split(f"[{separators}]", value)
        while tokens and not tokens[-1]:
            tokens.pop()
        return [
            re.sub("[^a-zA-Z0-9 -]", "", token).strip(" ").lower() for token in tokens
        ]

    assert_text_cases(
        spark,
        text.tokenize,
        {value: reference_tokenize(value, ", ") for value in texts},
    )
    assert_text_cases(
        spark,
        text.parse_amenities,
        {value: reference_tokenize(value, ",") for value in texts},
    )


@spark_test_settings
@given(pairs=st.lists(st.tuples(item_lists, item_lists), min_size=40))
def test_common_amenities_is_a_multiset_intersection(spark, pairs):
    expected = [(Counter(a) & Counter(b)).total() for a, b in pairs]
    results = evaluate(
        spark, text.common_amenities, ["array<string>"] * 2, [*pairs, (["a"], None)]
    )
    assert results == [*expected, None]


def test_round_half_up_rounds_ties_towards_positive_infinity(spark):
    values = [(2.5,), (-2.5,), (2.49,), (None,)]
    assert evaluate(spark, pricing.round_half_up, ["double"], values) == [
        3,
        -2,
        2,
        None,
    ]


def test_price_ceiling_is_exclusive_and_exact(spark):
    cases = {
        (110, 100, 10): False,
        (109, 100, 10): True,
        (111, 101, 10): True,
        (0, 0, 10): False,
        (0, 100, -150): False,
        (2**62, 2**62, 2**31 - 1): True,
        (5, None, 10): None,
    }
    results = evaluate(
        spark, pricing.under_price_ceiling, ["long", "long", "int"], cases
    )
    assert dict(zip(cases, results)) == cases


def test_whole_hundreds_truncates_towards_zero(spark):
    margins = [(99,), (100,), (199,), (-99,), (-150,)]
    assert evaluate(spark, pricing.whole_hundreds, ["int"], margins) == [
        0,
        100,
        100,
        0,
        -100,
    ]


def test_haversine_distance(spark):
    midtown = (40.7626835723, -73.9929774654)
    cases = {
        (0.0, 0.0, 1.0, 0.0): 111.226343,
        (0.0, 179.5, 0.0, -179.5): 111.226343,
        (0.0, 0.0, 0.0, 180.0): 20020.741663,
        (*midtown, 40.723040209230426, -73.95239387499741): 5.580233524,
        (*midtown, 40.761589999318005, -73.99080973866766): 0.219421079,
        (0.0, None, 1.0, 0.0): None,
    }
    symmetric_cases = [*cases, *(case[2:] + case[:2] for case in cases)]
    results = evaluate(spark, geo.haversine_km, ["double"] * 4, symmetric_cases)
    assert results == pytest.approx(2 * list(cases.values()), abs=1e-6)


@pytest.mark.parametrize(
    ("rings", "inside", "outside"),
    [
        ([TRIANGLE], [(1, 1), (0.1, 3.9), (3.3, 0.7)], [(3, 3), (0.10000001, 3.9)]),
        ([SQUARE], [(1, 1), (4, 2), (2, 4), (4, 4)], [(5, 2), (0, 2), (2, 0), (0, 4)]),
        ([SQUARE, HOLE], [(0.5, 0.5), (1, 2)], [(2, 2), (3, 2)]),
    ],
)
def test_point_in_polygon_ignores_winding_order_and_start_vertex(
    spark, rings, inside, outside
):
    variants = [
        rings,
        [ring[::-1] for ring in rings],
        [ring[1:] + ring[:1] for ring in rings],
    ]
    points = [(float(lat), float(lon)) for lat, lon in inside + outside]
    cases = [(*point, variant) for variant in variants for point in points]
    results = evaluate(
        spark, geo.point_in_polygon, ["double", "double", RINGS_SCHEMA], cases
    )
    assert results == ([True] * len(inside) + [False] * len(outside)) * len(variants)


def test_area_subtracts_holes_and_shrinks_with_latitude(spark):
    cases = [([SQUARE, HOLE], 0.0), ([SQUARE[::-1], HOLE], 60.0)]
    areas = evaluate(spark, geo.polygon_area_km2, [RINGS_SCHEMA, "double"], cases)
    assert areas == pytest.approx([12 * 111.226**2, 6 * 111.226**2])


def test_nights_per_year_rounds_exactly_and_clamps_on_overflow(spark):
    cases = [(0.2625, 5), (0.262499999999999, 4), (-0.2625, -4), (-0.27, -5), (None, 0)]
    cases += [(7e16, 12 * 10**17), (1e300, 2**63 - 1), (-1e300, -(2**63))]
    nights = pricing.round_nights_per_year(pricing.rate_units(F.col("rate")))
    assert_same_rows(
        create_df(spark, cases, "rate double").select("rate", nights), cases
    )
