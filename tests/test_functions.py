from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from visitledger.functions import cells, codes, dates, lists, money, privacy, text
from visitledger.period import MonthRange, Period

# Each case is (column expression, {input string: expected output}). The IDs are synthetic.
CASES = {
    "zero_pad": (
        partial(text.zero_pad, width=3),
        {"9": "009", "1234": "123", "": "000"},
    ),
    "single_line": (
        text.single_line,
        {" a\r\nb\n": "a b", "a\n\rb\tc": "a  b\tc", "\xa0": "\xa0"},
    ),
    "first_filled": (
        lambda c: text.first_filled(c, F.lit("x")),
        {"": "x", None: "x", " ": " "},
    ),
    "label": (
        lambda c: text.label(F.lit("01"), c),
        {"A": "[01]A", "": "[01]", None: None},
    ),
    "category": (codes.category, {" e119": "E11", "j0": "J0", " ": ""}),
    "diabetes": (
        codes.DIABETES.holds,
        {
            "E099": False,
            "E100": True,
            "e149": True,
            "E150": False,
            " E11": False,
            "E1": False,
        },
    ),
    "is_principal": (
        codes.is_principal,
        dict.fromkeys(["1", "01", "1 ", "1.0"], True)
        | dict.fromkeys([None, "", "P", "10", "1.5", "1d", "1\n"], False),
    ),
    "mask": (
        lambda c: privacy.mask_if_equal(F.lit(" 12 "), c),
        {"12": "xxx", "12 ": "xxx", "1-2": "12", None: "12"},
    ),
    "citizen_id": (
        privacy.citizen_id,
        {
            "9-0000 00000-00-1": "9000000000001",
            "0" * 13: None,
            "9" * 14: None,
            "๑" * 13: None,
        },
    ),
    "cut_to_cents": (
        lambda c: money.cut_to_cents(c.cast("decimal(38,3)")),
        {
            "-1.239": Decimal("-1.23"),
            "0.29": Decimal("0.29"),
            "1.999": Decimal("1.99"),
            None: None,
        },
    ),
    "no_negative_zero": (
        lambda c: money.cut_to_cents(c.cast("decimal(15,3)")).cast("string"),
        {"-0.009": "0.00"},
    ),
    "epoch_micros": (
        lambda c: dates.epoch_micros(c.cast("timestamp_ntz")),
        {
            "1970-01-02 00:00:00.000001": 86_400_000_001,
            "1969-12-31 23:59:59.5": -500_000,
        },
    ),
    "read_date": (
        cells.read_date,
        {"1/7/2568": date(2025, 7, 1), "29/2/2567": date(2024, 2, 29)}
        | dict.fromkeys(
            ["29/2/2568", "2025-02-30", "2025-7-1", "1/1/0543", "########"]
        ),
    ),
    "read_timestamp": (
        cells.read_timestamp,
        {"2025-08-04 12:00:00": datetime(2025, 8, 4, 12)}
        | dict.fromkeys(["2025-08-04", "2025-08-04 24:00:00", "2025-08-04 23:59:60"]),
    ),
    "read_amount": (
        cells.read_amount,
        {"1,200.5": Decimal("1200.5"), "-3": -3}
        | dict.fromkeys(["1.234", "6.8E+11", ".5", "+1"]),
    ),
    "read_code": (
        partial(cells.read_code, width=5),
        {"107": "00107", "123456": None, "1\n": None},
    ),
    "read_code_list": (cells.read_code_list, {",b,,A": ["b", "A"], None: []}),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, expected = CASES[name]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("given"))
    assert (
        dict(input_df.select("given", expression(F.col("given"))).collect()) == expected
    )


def test_distinct_values_are_ordered_by_minimum_sort_key(spark):
    df = spark.sql(
        "VALUES ('b', '2'), ('a', '2'), ('c', '4'), ('c', '1'), ('z', NULL), (NULL, '0') t(v, k)"
    )
    entries = F.collect_set(F.struct("k", "v", F.split("v", ",").alias("vs")))
    distinct_values, merged_values = df.agg(
        lists.distinct_ordered_by(entries, "v", by="k"),
        lists.merge_distinct_ordered_by(entries, "vs", by="k"),
    ).first()
    assert distinct_values == merged_values == ["z", "c", "a", "b"]


def test_to_comma_separated_returns_null_for_empty_array_but_keeps_empty_string(spark):
    result_df = spark.range(1).select(
        lists.to_comma_separated(F.lit([""])), lists.to_comma_separated(F.array())
    )
    assert tuple(result_df.first()) == ("", None)


def test_periods_reject_invalid_bounds():
    assert Period.month_of(date(2024, 2, 10)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    with pytest.raises(ValueError):
        Period(date(2025, 7, 2), date(2025, 7, 1))
    with pytest.raises(ValueError):
        MonthRange(date(2025, 7, 1), date(2025, 8, 15))
