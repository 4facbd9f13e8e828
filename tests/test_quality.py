"""Test the four data quality check types, the check suite and the quality gate."""

import logging
from collections import Counter

import pytest

from orderloom.functions.keys import match_key
from orderloom.model import ORDER_LINES
from orderloom.quality import checks
from orderloom.quality.checks import ERROR, DataQualityError
from orderloom.session import create_small_dataframe
from tests.helpers import get_executed_plan, create_dataframe
from tests.made_up import JAN, make_order_lines, order


def violations(df, check):
    return checks.build_check_report(df, [check]).first().violations


def create_batch_df(spark, *orders):
    return create_dataframe(spark, ORDER_LINES, make_order_lines({JAN: orders}))


@pytest.mark.parametrize(
    ("values", "repeats", "nulls"),
    [
        (["a", "A", "a ", ""], 0, 0),
        (["a", "a", "a"], 2, 0),
        ([None, None], 0, 2),
        ([], 0, 0),
    ],
)
def test_counts_duplicates_and_nulls_with_special_characters_in_column_name(
    spark, values, repeats, nulls
):
    column = "it's `odd`. \\"
    df = create_small_dataframe(
        spark, [[value] for value in values], "value string"
    ).toDF(column)
    assert violations(df, checks.unique(column)) == repeats
    assert violations(df, checks.not_null(column)) == nulls


@pytest.mark.parametrize(
    ("column", "sql_type", "expected"),
    [
        ("client_name", "string", 0),
        ("client_name", "int", 1),
        ("product_quantity", "integer", 0),
        ("payment_date", "timestamp", 1),
    ],
)
def test_has_type_validates_schema_type(spark, column, sql_type, expected):
    assert (
        violations(create_batch_df(spark, order()), checks.has_type(column, sql_type))
        == expected
    )


def test_is_product_of_requires_exact_equality_and_ignores_nulls(spark):
    rows = [(0.1, 3, 0.3), (0.5, 3, 1.5), (None, 3, 1.0), (2.0, 2**31 - 1, 2.0**32 - 2)]
    amounts_df = create_small_dataframe(
        spark, rows, "price double, pieces int, total double"
    )
    assert violations(amounts_df, checks.is_product_of("total", "price", "pieces")) == 1


def test_missing_columns_raise_data_quality_error(spark):
    with pytest.raises(DataQualityError, match="missing: currency, unit_price"):
        checks.build_check_report(
            create_batch_df(spark, order()).drop("unit_price", "currency")
        )


def test_check_suite_runs_in_single_scan(spark, awkward_dir):
    assert Counter(check.name for check in checks.ORDER_CHECKS) == {
        "all_values_unique": 1,
        "all_values_nonnull": 13,
        "column_is_correct_type": 12,
        "column_is_multiplied_correctly": 1,
    }
    assert (
        get_executed_plan(checks.quality_report(spark, awkward_dir)).count("FileScan")
        == 1
    )


def test_match_key_only_lowercases_and_trims_spaces(spark):
    expected_keys = {
        " ÉLAN  Ltd ": "élan  ltd",
        "\tA\xa0": "\ta\xa0",
        "  ": "",
        None: None,
    }
    texts_df = create_small_dataframe(
        spark, [[text] for text in expected_keys], "text string"
    )
    assert dict(texts_df.select("text", match_key("text")).collect()) == expected_keys
