"""Tests for reading CSV deliveries. The malformed files are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from scoreboard.errors import ChecksFailed
from scoreboard.jobs.ingest import REJECTED_FILES, load_delivery, run_ingest_checks
from scoreboard.quality import records
from scoreboard.session import session_settings
from scoreboard.sources.csv import HEADER_MAPPINGS, Delivery
from tests.helpers import make_df, tuples

FILES_SCHEMA = "file_id long, dataset string, body string"


def test_fields_round_trip_across_dialects_and_column_orders(spark):
    rng, bodies, expected = random.Random(4), [], []
    for file_id in range(40):
        header = rng.sample(["constructorId", "name", "url", "Name"], 4)
        body = io.StringIO()
        body.write(rng.choice(["", "\ufeff"]))
        writer = csv.DictWriter(
            body,
            header,
            restval='a,"b"',
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for constructor_id in range(8):
            size = 20_000 if file_id == constructor_id == 0 else rng.randint(0, 6)
            name = "".join(rng.choices('a ,";\\\u00e9\u2028\U0001f3c1', k=size))
            writer.writerow({"constructorId": constructor_id, "name": name})
            expected.append((file_id, str(constructor_id), name))
        bodies.append((file_id, "constructors", body.getvalue()))
    delivery = Delivery.from_bodies(make_df(spark, FILES_SCHEMA, bodies))
    assert tuples(delivery.fields("constructors")) == expected


def test_file_and_table_deliveries_parse_identically(spark, odd_dir, tmp_path):
    dataset_dirs = {
        dataset: tmp_path / "raw files" / dataset for dataset in HEADER_MAPPINGS
    }
    for row in pq.read_table(f"{odd_dir}/csv_files.parquet").to_pylist():
        if dataset_dir := dataset_dirs.get(row["dataset"]):
            dataset_dir.mkdir(parents=True, exist_ok=True)
            (dataset_dir / f"{row['file_id']}.csv").write_bytes(
                (row["body"] or "").encode()
            )
    # Use small input splits so that each of the larger files is read by several tasks.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(spark, split_conf):
        file_delivery = Delivery.from_paths(
            spark, {name: str(path) for name, path in dataset_dirs.items()}
        )
    table_delivery = load_delivery(spark, odd_dir)

    def collect_with_numeric_ids(df):
        file_id_expr = r"CAST(regexp_extract(file_id, '([0-9]+)[.]csv', 1) AS long)"
        return tuples(df, file_id_expr, *df.columns[1:])

    assert collect_with_numeric_ids(file_delivery.header_verdicts()) == tuples(
        table_delivery.header_verdicts()
    )
    for dataset in HEADER_MAPPINGS:
        assert collect_with_numeric_ids(file_delivery.fields(dataset)) == tuples(
            table_delivery.fields(dataset)
        )


def test_ingest_quarantines_rejected_files_and_counts_records_without_id(
    spark, warehouse
):
    bodies = [
        (1, "races", "raceId,date\n1,2020-01-05\nx,2020-01-06\n\\N,2020-01-07"),
        (2, "races", "raceId;date\n2;2020-01-05"),
        (3, "constructors", "constructorId,Name\nx,Alder"),
        (4, "notes", "topic\nweather"),
    ]
    counters = run_ingest_checks(
        Delivery.from_bodies(make_df(spark, FILES_SCHEMA, bodies)), warehouse
    )
    assert counters["rejected_files"] == 2
    assert counters["records_without_id"] == {"races": 2, "constructors": 0}
    quarantine_df = spark.read.parquet(warehouse.path("quarantine", REJECTED_FILES))
    assert tuples(quarantine_df, "file_id", "missing_columns") == [
        (2, "date,raceId"),
        (3, "name"),
    ]


def test_newline_in_quoted_field_is_reported_and_can_fail_ingest(spark, warehouse):
    body = 'constructorId,name\n1,"Alder\nRacing"\n2,"Birch ""B"""'
    delivery = Delivery.from_bodies(
        make_df(spark, FILES_SCHEMA, [(1, "constructors", body)])
    )
    assert tuples(delivery.torn_lines(), "line") == [('1,"Alder',), ('Racing"',)]
    with pytest.raises(ChecksFailed, match=r"closed_quotes \(2\)"):
        run_ingest_checks(delivery, warehouse, need_whole_lines=True)


def test_malformed_lines_keep_line_numbers_across_input_splits(
    spark, warehouse, tmp_path
):
    reasons_by_line = {
        '1,2,"3': "broken_quoting",
        "1,2": "too_few_fields",
        "1,2,3,": "too_many_fields",
        "NA,2,oops": "bad_id",
        '1,2,"4,5"': "bad_value",
    }
    lines = [
        "raceId,constructorId,points",
        *["1,2,NA", "", '"1", 2 ,-3'] * 40,
        *reasons_by_line,
        "1,2",
    ]
    (tmp_path / "results.csv").write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        numbered_lines = records.read_numbered_lines(
            spark, {"constructor_results": f"{tmp_path}/results.csv"}
        )
    expected = [
        (n, reasons_by_line[line], line)
        for n, line in enumerate(lines, 1)
        if line in reasons_by_line
    ]
    assert (
        tuples(records.faulty_lines(numbered_lines), "line_no", "reason", "line_text")
        == expected
    )
    counters = records.run_record_audit(numbered_lines, warehouse)
    assert counters == dict.fromkeys(reasons_by_line.values(), 1) | {
        "too_few_fields": 2
    }
