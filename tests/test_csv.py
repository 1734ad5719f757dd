"""Tests for strict CSV reading and writing. All edge-case and malformed inputs are synthetic."""

from __future__ import annotations

import csv
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import SMALL_SHOP, make_dataframe, write_csv_folder
from tests.comparing import assert_same_rows, collect_rows
from tillworks.schema import CSV_RECORDS, ORDERS, PRODUCTS, REVIEWS, TABLES
from tillworks.sources import csv_files
from tillworks.sources.csv_records import parse_records

HEADER = ",".join(REVIEWS.columns)


def parse_csv_texts(spark, table, texts):
    rows = [
        {"record_id": record_id, "record_text": text}
        for record_id, text in enumerate(texts)
    ]
    return parse_records(make_dataframe(spark, CSV_RECORDS, rows), table).orderBy(
        "record_id"
    )


def random_reviews(count: int) -> list[dict]:
    rng = Random(7)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\n\n",
        "é",
        "😀",
        "NA",
        "\0",
        HEADER,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(count)
    ]
    texts += [f"\n{HEADER}\n", "line\n" * 2000]
    return [
        {"review_id": review_id, "review_text": text}
        for review_id, text in enumerate(texts)
    ]


def test_reports_first_parse_error_per_record(spark):
    expected_errors = {
        "1,2,2024-02-29,-0.5,NA,": (None, None),
        '"007",-2,"0001-01-01",9999999999999999.99,"",","': (None, None),
        ",,,,,": (None, None),
        '1,2,2024-01-01,1,"open,x': ("quoting", None),
        '1,2,2024-01-01,1,a"b,x': ("quoting", None),
        '1,2,2024-01-01,1,"a" ,x': ("quoting", None),
        "1,2,2024-01-01,1,a,x\n": ("quoting", None),
        'x,"': ("quoting", None),
        "x,2,2024-01-01,1,a": ("field_count", None),
        "1,2,2024-01-01,1,a,b,": ("field_count", None),
        " 1,x,2024-01-01,1,a,b": ("type", "order_id"),
        "1,9223372036854775808,2024-01-01,1,a,b": ("type", "customer_id"),
        "1,2,2023-02-29,1,a,b": ("type", "order_date"),
        "1,2,0000-01-01,1,a,b": ("type", "order_date"),
        '1,2,2024-01-01,"1,000.00",a,b': ("type", "total_amount"),
        "1,2,2024-01-01,1.005,a,b": ("type", "total_amount"),
        "1,2,2024-01-01,10000000000000000,a,b": ("type", "total_amount"),
    }
    parsed = parse_csv_texts(spark, ORDERS, [*expected_errors, ""])
    assert collect_rows(parsed.select("reason", "column_name")) == list(
        expected_errors.values()
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'word, "quoted"\n' * 100_000
    record = '1,2,3,4,"' + text.replace('"', '""') + '",'
    assert parse_csv_texts(spark, REVIEWS, [record]).first().review_text == text


def test_arbitrary_text_round_trips(spark, tmp_path):
    rows = random_reviews(500)
    reviews = make_dataframe(spark, REVIEWS, rows).repartition(3)
    assert csv_files.write_csv(reviews, str(tmp_path / "out")) == {
        "row_count": len(rows)
    }
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "out"), REVIEWS), reviews)

    texts = []
    for part_file in (tmp_path / "out").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            texts += [row["review_text"] for row in csv.DictReader(file)]
    assert sorted(texts) == sorted(row["review_text"] for row in rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_across_multiple_partitions(
    spark, tmp_path, configure, line_end
):
    rows = random_reviews(600)
    path = f"{write_csv_folder(tmp_path, {'reviews': rows}, line_end)}/reviews.csv"
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    assert_same_rows(
        csv_files.read_csv(spark, path, REVIEWS), make_dataframe(spark, REVIEWS, rows)
    )


def test_sorts_only_splits_with_multiline_fields(spark, tmp_path, configure):
    rows = [
        {"review_id": review_id, "review_text": 'a "plain" one'}
        for review_id in range(3000)
    ]
    rows[1500]["review_text"] = "one of the lines that fill whole splits\n" * 200
    path = f"{write_csv_folder(tmp_path, {'reviews': rows})}/reviews.csv"
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    with patch.object(
        csv_files, "_join_lines", wraps=csv_files._join_lines
    ) as join_lines_spy:
        assert_same_rows(
            csv_files.read_csv(spark, path, REVIEWS),
            make_dataframe(spark, REVIEWS, rows),
        )
    assert 200 < join_lines_spy.call_args.args[0].count() < 400


def test_unclosed_quote_does_not_consume_remaining_records(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text(f'{HEADER}\n1,1,1,1,"never closed,\n' + "2,1,1,1,fine,\n" * 500)
    records = csv_files.scan_csv_files(spark, {str(path): REVIEWS.columns})[0].records()
    reason_counts = parse_records(records, REVIEWS).groupBy("reason").count()
    assert dict(reason_counts.collect()) == {"quoting": 1, None: 500}


def test_byte_order_mark_quoted_header_and_blank_lines_are_accepted(spark, tmp_path):
    quoted_header = ",".join(f'"{name}"' for name in REVIEWS.columns)
    path = tmp_path / "reviews.csv"
    path.write_bytes(f"\ufeff{quoted_header}\r\n\r\n1,2,3,4,ok,\r\n\n5,6,7,,,".encode())
    assert_same_rows(
        csv_files.read_csv(spark, str(path), REVIEWS),
        [(1, 2, 3, 4, "ok", None), (5, 6, 7, None, None, None)],
    )


def test_read_raises_on_missing_file_invalid_header_or_malformed_record(
    spark, tmp_path
):
    path = tmp_path / "reviews.csv"
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv(spark, str(path), REVIEWS)
    path.write_text(HEADER.replace("product_id,customer_id", "customer_id,product_id"))
    with pytest.raises(csv_files.HeaderError):
        csv_files.read_csv(spark, str(path), REVIEWS)
    path.write_text("")
    with pytest.raises(csv_files.HeaderError):
        csv_files.read_csv(spark, str(path), REVIEWS)
    path.write_text(f"{HEADER}\n1,2,3,five,,\n")
    with pytest.raises(SparkRuntimeException, match="malformed reviews record"):
        csv_files.read_csv(spark, str(path), REVIEWS).count()


def test_money_has_two_decimals_and_no_exponent(spark, tmp_path):
    rows = [{"price": "12345678.9", "created_date": "0001-02-03"}, {"price": "0"}]
    csv_files.write_csv(
        make_dataframe(spark, PRODUCTS, rows).coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text().splitlines()[1:] == [
        ",,,,12345678.90,,,0001-02-03",
        ",,,,0.00,,,",
    ]


def test_overwrite_archives_previous_export(spark, shop, tmp_path):
    write_csv_folder(tmp_path, {"reviews": SMALL_SHOP["reviews"] * 2})
    for _ in range(2):
        csv_files.write_dataset(spark, shop, str(tmp_path))
    reloaded = csv_files.read_dataset(spark, str(tmp_path))
    for name in TABLES:
        assert_same_rows(reloaded[name], shop[name])
    assert len(list((tmp_path / "_replaced").glob("reviews.csv-*"))) == 2


def test_multiline_record_can_span_many_splits(spark, tmp_path, configure):
    text = ("x" * 9999 + "\n") * 7000
    path = f"{write_csv_folder(tmp_path, {'reviews': [{'review_text': text}]})}/reviews.csv"
    configure({"spark.sql.files.maxPartitionBytes": "8m"})
    lengths = csv_files.read_csv(spark, path, REVIEWS).selectExpr("length(review_text)")
    assert collect_rows(lengths) == [(70_000_000,)]


def test_schema_inference_uses_all_rows_and_preserves_strings(spark, tmp_path):
    path = tmp_path / "any.csv"
    with pytest.raises(FileNotFoundError, match="any.csv"):
        csv_files.read_csv_without_schema(spark, str(path))
    path.write_text(
        'id,"unit, price",a.b,day,late,spaced,nothing,note\n'
        + "1,2,3,2024-02-29,1,1,,NA\n" * 500
        + '-2,0.5,1e-3,"",2023-02-29, 1,"","say ""hi""\n\\"\n'
    )
    df = csv_files.read_csv_without_schema(spark, str(path))
    assert df.columns[:3] == ["id", "unit, price", "a.b"]
    expected_dtypes = ["bigint", "decimal(18,2)", "double", "date"] + ["string"] * 4
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes and df.count() == 501
    expected_last_row = (-2, 0.5, 0.001, None, "2023-02-29", " 1", None, 'say "hi"\n\\')
    assert collect_rows(df.filter("id < 0")) == [expected_last_row]


def test_export_is_parsed_once_and_malformed_records_are_quarantined(
    spark, shop, tmp_path
):
    export_dir = write_csv_folder(tmp_path, SMALL_SHOP)
    with (tmp_path / "orders.csv").open("a") as file:
        file.write("107,1,yesterday,,,\n")
    parsed, malformed_df = csv_files.parse_dataset(spark, export_dir)
    assert_same_rows(parsed.orders, shop.orders)
    assert all(path.endswith(".parquet") for path in parsed.orders.inputFiles())
    assert collect_rows(malformed_df) == [
        ("107,1,yesterday,,,", "type", "order_date", "orders")
    ]
