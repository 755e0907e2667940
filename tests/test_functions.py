"""Scalar expressions: period rules, locale numbers, labels and file names."""

import datetime as dt

from pyspark.sql import functions as F

from sheetfold.functions import (
    collapse_ws, locale_number, normalize_label, number_text, period_of,
    plain_decimal,
)

D = dt.date


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_named_period(spark):
    labels = ["за январь 2024", "за Февраль 2024", "за январь-март 2024", "за март 2023", "итого за май 2025 г.",
              "за мартобря 2024", "январь 2024", None]
    assert _eval(spark, labels, lambda c: period_of(c, "named")) == [
        D(2024, 1, 31), D(2024, 2, 29), None, D(2023, 3, 31), D(2025, 5, 31), None, None, None,
    ]


def test_mm_yy_rules(spark):
    labels = ["01.24", "02.24*", "01.2024", "13.24", "12.24 г.", " 12.24", "1.24", "00.24"]
    assert _eval(spark, labels, lambda c: period_of(c, "prefix")) == [
        D(2024, 1, 31), D(2024, 2, 29), None, None, D(2024, 12, 31), None, None, None,
    ]
    # "12.24 г." keeps the dot of "г." under the clean rule, giving three parts
    assert _eval(spark, labels, lambda c: period_of(c, "clean")) == [
        D(2024, 1, 31), D(2024, 2, 29), None, None, None, D(2024, 12, 31), D(2024, 1, 31), None,
    ]
    assert _eval(spark, labels, lambda c: period_of(c, "strict")) == [
        D(2024, 1, 31), None, None, None, None, None, D(2024, 1, 31), None,
    ]


def test_locale_numbers(spark):
    texts = ["1 234,5", "", "nan", "-", "x", "12.5", "-3", "1 234", " 7 ", "+4,25", "1e5", "NaN"]
    assert _eval(spark, texts, locale_number) == [1234.5, 0.0, 0.0, None, None, 12.5, -3.0, None, 7.0, 4.25, None, None]


def test_plain_decimal_with_outer_space(spark):
    texts = [" 12.5\t", "12,5", "-", "5.", ".5"]
    assert _eval(spark, texts, lambda c: plain_decimal(c, outer_space=True)) == [12.5, None, None, None, None]


def test_labels(spark):
    raw = ["  2. Обрабатывающая  промышленность\t", "ТРАНСПОРТ  и складирование", "10.Информация и связь"]
    assert _eval(spark, raw, collapse_ws) == ["2. Обрабатывающая промышленность", "ТРАНСПОРТ и складирование",
                                               "10.Информация и связь"]
    assert _eval(spark, raw, normalize_label) == ["обрабатывающая промышленность", "транспорт и складирование",
                                                   "информация и связь"]


def test_number_text(spark):
    assert _eval(spark, [7.0, 100.5, 0.1, -3.0], number_text, "v double") == ["7.0", "100.5", "0.1", "-3.0"]
