"""Tests that parsing large files in chunks produces the same rows as whole-file parsing."""

import re
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from gridgauge.plans.weather import load_state_weather, weather_coverage
from gridgauge.sources import deliveries, stations
from gridgauge.sources.delimited import LATIN_1, UTF_8, read_delimited
from gridgauge.sources.indicators import HEADERS
from gridgauge.sources.pieces import chunk_files
from tests.support.building import (
    make_csv_file,
    make_file_rows,
    make_indicator_row,
    make_station_file,
    write_files,
    write_tables,
)
from tests.support.comparing import assert_rows_equal, collect_rows, read_skipped_files


@pytest.mark.parametrize(
    "source, text_format, inspect, parse",
    [
        (
            "station_files",
            stations.STATION_FORMAT,
            stations.inspect_files,
            stations.hourly_readings,
        ),
        (
            "indicator_files",
            deliveries.DELIVERY_FORMAT,
            deliveries.inspect_deliveries,
            deliveries.split_deliveries,
        ),
    ],
    ids=["stations", "deliveries"],
)
@pytest.mark.parametrize("records", [1, 7])
def test_chunking_preserves_rows(
    spark, awkward_dir, source, text_format, inspect, parse, records
):
    files_df = spark.read.parquet(f"{awkward_dir}/{source}.parquet")
    chunks_df = chunk_files(files_df, text_format, records=records)
    assert chunks_df.count() > 10 * files_df.count()
    assert_rows_equal(parse(inspect(chunks_df)), collect_rows(parse(inspect(files_df))))
    skip_reasons_df = inspect(files_df).select("file_path", "reason")
    assert_rows_equal(
        inspect(chunks_df).select("file_path", "reason").distinct(),
        collect_rows(skip_reasons_df),
    )


def test_large_station_file_is_split_across_partitions_and_counted_once(
    spark, tmp_path
):
    content = make_station_file("AA", "A", "A1", ["2025/01/01;0000 UTC;10;3"] * 100_000)
    files = {"2025/a.csv": content, "2025/b.csv": content.replace(b"RAJADA", b"")}
    data_dir = write_tables(tmp_path, station_files=make_file_rows(files))

    partition_counts_df = (
        stations.load_station_readings(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.count() >= min(spark.sparkContext.defaultParallelism, 4)
    assert_rows_equal(
        load_state_weather(spark, data_dir), [("AA", 2025, 1, 1e6, 3.0, 100_000, 1)]
    )
    assert_rows_equal(weather_coverage(spark, data_dir), [(2, 1, 1, 1)])


def test_large_delivery_ingestion_is_all_or_nothing(spark, tmp_path, job_log):
    multiline_row = make_indicator_row("1", "DEC", 2026, 3, "1", name="a\nb")
    content = make_csv_file([HEADERS.values(), *[multiline_row] * 40_000])
    # The last two files are intentionally corrupted.
    files = {"a.csv": content, "b.csv": content + b"\xff", "c.csv": b"x" + content}
    data_dir = write_tables(tmp_path, indicator_files=make_file_rows(files))

    reports_df = deliveries.ingest_indicator_files(spark, data_dir)
    assert_rows_equal(
        reports_df.groupBy("file_path", "set_name").count(), [("a.csv", "a\nb", 40_000)]
    )
    expected_skipped = [
        ("b.csv", "not_utf8"),
        ("c.csv", f"no_column_{HEADERS['set_id']}"),
    ]
    assert_rows_equal(read_skipped_files(spark, job_log), expected_skipped)


def test_reads_full_preamble_regardless_of_length(spark, tmp_path):
    # One of these lengths puts the 2048-byte boundary between the header's CR and LF.
    names = ["N" * length for length in [*range(1800, 1900), 50_000]]
    files = {
        f"2025/{len(name)}.csv": make_station_file(
            "AA", name, "A1", ["2025/1/1;;2;3"], line_end="\r\n"
        )
        for name in names
    }
    data_dir = write_tables(tmp_path, station_files=make_file_rows(files))
    readings_df = stations.load_station_readings(spark, data_dir)
    assert_rows_equal(
        readings_df.select("station", "rain_mm"), [(name, 2.0) for name in names]
    )


@pytest.mark.parametrize(
    "encoding, codec, line_end",
    [(UTF_8, "utf-8-sig", "\r\n"), (LATIN_1, "latin-1", "\n")],
)
def test_reads_multiline_fields_regardless_of_split_size(
    spark, tmp_path, settings, like_a_cluster, encoding, codec, line_end
):
    rng = Random(3)
    texts = [
        "São",
        'a "b"',
        "a;b",
        "a\nb",
        "\n\n\n",
        'a\r\n"b";\nc',
        "x\n" * 300,
        "A;B",
    ]
    rows = [(str(number), *rng.choices(texts, k=2)) for number in range(400)]
    header = ["N", " A", "B"]
    files = {
        f"{index}.csv": make_csv_file(
            [header, [], *rows[index::2]], codec, lineterminator=line_end
        )
        for index in (0, 1)
    }
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    headers = {"number": "N", "first": "A", "second": "B"}
    data_dir = write_files(tmp_path, files)
    expected = [tuple(text.replace(line_end, "\n") for text in row) for row in rows]
    assert_rows_equal(read_delimited(spark, [data_dir], headers, encoding), expected)


def test_multiline_file_does_not_prevent_splitting_other_files(
    spark, tmp_path, settings
):
    files = {
        "a b.csv": b'A\n"two\nlines"\n5" pipe\n',
        "clean.csv": b"A\n" + b"x\n" * 10_000,
    }
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    df = read_delimited(spark, [write_files(tmp_path, files)], {"first": "A"}, UTF_8)
    assert df.select(spark_partition_id()).distinct().count() >= 10
    assert_rows_equal(
        df.groupBy("first").count(), [("two\nlines", 1), ('5" pipe', 1), ("x", 10_000)]
    )


def test_only_large_file_is_shuffled_when_input_has_many_splits(
    spark, tmp_path, settings
):
    line = "2025/01/01;0000 UTC;10;3"
    files = {
        f"2025/{n}.csv": make_station_file("AA", "A", "A1", [line]) for n in range(200)
    }
    files["2025/huge.csv"] = make_station_file("AA", "B", "B1", [line] * 100_000)
    write_files(tmp_path / "station_files", files)
    settings({"spark.sql.files.maxPartitionBytes": "600k"})

    readings_df = stations.load_station_readings(spark, str(tmp_path))
    partition_counts_df = (
        readings_df.filter("station = 'B'").groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.count() >= min(spark.sparkContext.defaultParallelism, 4)
    plan = readings_df._jdf.queryExecution().executedPlan().toString()
    [shuffle] = re.findall("Exchange .*", plan)
    assert "piece" in shuffle
