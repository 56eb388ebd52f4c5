"""Test the parsers for raw text input. The malformed samples are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import col, lit

from tests.building import at, evaluate_expression
from tillhouse import schemas
from tillhouse.functions.csv import split_fields
from tillhouse.functions.json import decode, json_type, parse_json_document
from tillhouse.functions.money import sum_to_cents
from tillhouse.functions.text import parse_flag, parse_number
from tillhouse.functions.times import parse_time


def read(spark, parser, texts) -> dict:
    values = evaluate_expression(
        spark, "text string", [(text,) for text in texts], parser(col("text"))
    )
    return dict(zip(texts, values))


def test_parse_flag(spark):
    expected = (
        dict.fromkeys(["1", "t", "TRUE", "y", " yes ", "\tY\n"], True)
        | dict.fromkeys(["0", "F", "false", "N", "no "], False)
        | dict.fromkeys(["2", "on", "tr", "1.0", "", "\u00a01", None])
    )
    assert read(spark, parse_flag, expected) == expected


def test_parse_number(spark):
    valid = {
        "7": 7.0,
        "-7.50": -7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        " 3.1\t": 3.1,
    }
    invalid = [
        "6,5",
        "n/a",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        ".",
        "1 2",
        "1e",
        "٣",
        "1\u2028",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(spark, parse_number, expected) == expected


def test_parse_time(spark):
    valid = {
        "2024-02-29": "2024-02-29 00:00",
        "2024-03-10 02:30": "2024-03-10 02:30",
        "2024-01-01T10:00Z": "2024-01-01 10:00",
        "2024-01-01 00:10+05:30": "2023-12-31 18:40",
        "2024-01-01T10:00:59-03:00": "2024-01-01 13:00:59",
        " 2024-11-03 01:30:00.1234567\t": "2024-11-03 01:30:00.123456",
        "1969-12-31 23:59:59.5Z": "1969-12-31 23:59:59.500",
    }
    invalid = [
        *(
            "2023-02-29",
            "2024-13-01 10:00",
            "2024-01-01 24:00",
            "2024-01-01 10:60",
            "2024-1-1",
        ),
        *(
            "2024",
            "2024-01-01 10",
            "2024-01-01Z",
            "2024-01-01 10:00 UTC",
            "2024-01-01 10:00.5",
        ),
        *("01/02/2024", "today", "", None),
    ]
    expected = {
        text: at(f"{time}+00:00") for text, time in valid.items()
    } | dict.fromkeys(invalid)
    assert read(spark, parse_time, expected) == expected


def test_parse_json_document_requires_exactly_one_value(spark):
    valid = {
        ' {"a": [1]}\n': "object",
        "[]": "array",
        '"x"': "string",
        "-1e3": "number",
        "99999999999999999999": "number",
        "false": "boolean",
        "null": "null",
    }
    invalid = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1, 2",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        read(spark, lambda text: json_type(parse_json_document(text)), expected)
        == expected
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = """{
        "order": {"id": "1", "establishment_id": 2.0, "created_at": 5, "payment_method": "cash",
                  "total_amount": 7, "ID": 9},
        "items": [3, {"id": 9223372036854775807, "quantity": "two", "unit_price": "1.5"}, null,
                  {"id": 9223372036854775808, "order_id": true, "unit_price": 1e-1}]}"""
    (sale,) = evaluate_expression(
        spark, "body string", [(body,)], decode(col("body"), schemas.SALE)
    )

    def drop_nulls(fields):
        return fields and {
            name: value for name, value in fields.items() if value is not None
        }

    assert drop_nulls(sale["order"]) == {"payment_method": "cash", "total_amount": 7.0}
    assert list(map(drop_nulls, sale["items"])) == [
        None,
        {"id": 2**63 - 1},
        None,
        {"unit_price": 0.1},
    ]


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a," \\é', k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(500)
    ] + [['"' * 20_000, "x," * 20_000]]

    def to_csv_row(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return (buffer.getvalue(),)

    assert (
        evaluate_expression(
            spark,
            "line string",
            list(map(to_csv_row, records)),
            split_fields(col("line")),
        )
        == records
    )


def test_sums_do_not_depend_on_partitioning(spark):
    amounts_df = spark.range(1001).select(lit(0.005).alias("amount"))
    totals = {
        amounts_df.repartition(n).agg(sum_to_cents(col("amount"))).first()[0]
        for n in (1, 3, 7)
    }
    assert totals == {5.01}
