import csv
import io
import itertools
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from bonusgrid.functions import dates, german_text, money, names
from bonusgrid.schemas import BIGINT, MONEY


def evaluate(spark, function, *columns) -> list:
    df = spark.createDataFrame(
        pa.table({f"c{n}": list(values) for n, values in enumerate(columns)})
    )
    return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()


def assert_maps(spark, function, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**9), 10**9, places=12), st.decimals("0.01", 50, places=2)
        ),
        min_size=40,
    )
)
def test_rounding_matches_exact_fractions(spark, cases):
    values, steps = zip(*cases, strict=True)
    for function, round_to_int in (
        (money.round_up, math.ceil),
        (money.round_down, math.floor),
    ):
        expected = [
            round_to_int(Fraction(value) / Fraction(step)) * step
            for value, step in cases
        ]
        assert evaluate(spark, function, values, steps) == expected


def test_rounding_handles_negative_values_and_invalid_steps(spark):
    values = [Decimal(text) for text in ("-7", "0.3", "7", "7", "7")]
    steps = [Decimal(5), Decimal("0.1"), Decimal(0), Decimal(-5), None]
    common_expected = [Decimal("0.3"), None, None, None]
    assert evaluate(spark, money.round_up, values, steps) == [-5, *common_expected]
    assert evaluate(spark, money.round_down, values, steps) == [-10, *common_expected]


def test_date_parsers_accept_only_valid_dates_in_exact_format(spark):
    malformed = [
        "31.02.2019",
        "1.3.19",
        " 1.3.2019",
        "1.3.2019\n",
        "2019-03-01",
        "1.1.0000",
        None,
    ]
    valid = {"1.3.2019": date(2019, 3, 1), "29.02.2024": date(2024, 2, 29)}
    assert_maps(spark, dates.parse_german_date, valid | dict.fromkeys(malformed))
    compact = {"20240229": date(2024, 2, 29)} | dict.fromkeys(
        ["20230229", "2024011", "2024", ""]
    )
    assert_maps(spark, dates.parse_compact_date, compact)


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_business_day_starts_at_berlin_midnight(spark, settings_of, session_zone):
    settings_of({"spark.sql.session.timeZone": session_zone})
    expected = {
        datetime(2024, 1, 15, 22, 59, 59, 999999, tzinfo=UTC): date(2024, 1, 15),
        datetime(2024, 1, 15, 23, tzinfo=UTC): date(2024, 1, 16),
        datetime(2024, 7, 15, 22, tzinfo=UTC): date(2024, 7, 16),
    }
    assert_maps(spark, dates.business_date, expected)


def test_feed_can_be_listed_as_electricity_and_priced_as_gas(spark):
    assert_maps(
        spark, names.listed_commodity, {"Privat_Strom": "Strom", "strom": "Gas"}
    )
    assert_maps(
        spark, names.priced_commodity, {"Privat_Strom": "Gas", "Strom_Heiz": "Strom"}
    )


def test_target_group_is_resolved_by_precedence(spark):
    assert_maps(
        spark, names.target_group, {"Heiz_Gewerbe": "Gewerbe", "Gas_Sonder": None}
    )
    assert_maps(
        spark,
        names.prices_net,
        {"Heiz_Gewerbe": True, "Heiz": False, "Gas_Sonder": None},
    )


def test_field_splitting_matches_csv_module_for_all_short_records(spark):
    records = [
        "".join(chars)
        for n in range(1, 9)
        for chars in itertools.product('a";', repeat=n)
    ]
    expected = [
        next(csv.reader(io.StringIO(record), delimiter=";")) for record in records
    ]
    assert evaluate(spark, german_text.field_values, records) == expected


def test_long_quoted_field_is_not_truncated(spark):
    value = 'ä";\n' * 50_000
    record = '1;"' + value.replace('"', '""') + '";2'
    assert evaluate(spark, german_text.field_values, [record]) == [["1", value, "2"]]


def test_number_parsing_is_strict_and_rounds_half_up(spark):
    invalid = [
        "1.234,56",
        "28.5",
        " 1",
        "1\n",
        "1,",
        ",5",
        "+1",
        "1e3",
        "٣",
        "9999999999,995",
        "",
    ]
    valid = {"12": Decimal(12), "0,005": Decimal("0.01"), "-0,005": Decimal("-0.01")}
    valid |= {"0" * 50 + "1,00" + "4" * 60: Decimal(1)}
    assert_maps(
        spark,
        lambda text: german_text.parse_number(text, MONEY),
        valid | dict.fromkeys(invalid),
    )
    integers = {"-007": -7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "1,0": None}
    assert_maps(spark, lambda text: german_text.parse_number(text, BIGINT), integers)


def test_outside_cp1252_flags_exactly_the_unencodable_characters(spark):
    chars = [chr(code) for code in [*range(0x2200), 0x1F600]]
    expected = [not char.encode("cp1252", errors="ignore") for char in chars]
    assert evaluate(spark, german_text.outside_cp1252, chars) == expected
