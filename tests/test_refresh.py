"""End-to-end CLI refresh tests on a dataset small enough to verify by hand."""

import json
import shutil
from functools import partial
from pathlib import Path

import pytest

from scoreboard.cli import main
from scoreboard.jobs.reports import MONTH_INDEX, read_published_leaderboard
from scoreboard.plans.history import History
from scoreboard.plans.leaderboards import to_chart_bars, get_leaderboard
from scoreboard.sources.warehouse import Warehouse
from tests.helpers import (
    get_parquet_mtimes,
    power_cut_while_publishing,
    run_concurrently,
    tuples,
)

# Synthetic data, including invalid scores. The unused middle columns catch positional reads.
RAW_FILES = {
    "races.csv": [
        "raceId,venue,date",
        *("1,north,2020-01-05", "2,south,2020-01-31", "3,east,2020-02-29"),
        *("4,west,2020-05-01", "5,north,2021-01-10"),
    ],
    "constructors.csv": [
        "constructorId,code,name",
        *('1,"al","Alder"', '2,"bi","Birch, Ltd"', '3,"ce","Cèdre"'),
    ],
    "constructor_results/alder.csv": [
        "raceId,constructorId,points",
        *("1,1,10", "2,1,5.5", "3,1,31", "4,1,0", "5,1,8"),
    ],
    "constructor_results/others.csv": [
        "points,raceId,constructorId",
        *(
            "\\N,1,2",
            "4,3,2",
            "6,4,2",
            "15.5,1,3",
            "-2,3,3",
            "oops,4,3",
            "8,5,3",
            "4,3,4",
        ),
    ],
    "constructor_results/pointless.csv": ["raceId,constructorId", "1,9"],
}
EXPECTED_LEADERBOARDS = [
    ("2020-01", 1, 1, "Alder", 15.5, None),
    ("2020-01", 2, 3, "Cèdre", 15.5, None),
    ("2020-01", 3, 2, "Birch, Ltd", None, None),
    ("2020-02", 1, 1, "Alder", 31.0, 1.0),
    ("2020-02", 2, 2, "Birch, Ltd", 4.0, None),
    ("2020-02", 3, 4, None, 4.0, None),
    ("2020-02", 4, 3, "Cèdre", None, None),
    ("2020-05", 1, 2, "Birch, Ltd", 6.0, 0.5),
    ("2020-05", 2, 1, "Alder", 0.0, -1.0),
    ("2020-05", 3, 3, "Cèdre", None, None),
    ("2021-01", 1, 1, "Alder", 8.0, None),
    ("2021-01", 2, 3, "Cèdre", 8.0, None),
]


@pytest.fixture
def raw(tmp_path) -> Path:
    for name, lines in RAW_FILES.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), encoding="utf-8")
    return tmp_path / "raw"


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args) -> dict:
        assert main([*map(str, args), "--root", warehouse.root]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_full_refresh_builds_leaderboards_from_csv(spark, raw, warehouse, run, capsys):
    spark.range(1).write.parquet(warehouse.month_layer.path)
    metrics = run("full-refresh", "--csv", raw)

    assert tuples(warehouse.leaderboards.read()) == EXPECTED_LEADERBOARDS
    assert metrics["intake"]["rejected_files"] == 1
    rejected = spark.read.parquet(metrics["intake"]["rejected_files_listed_in"]).first()
    assert (Path(rejected.file_id).name, rejected.missing_columns) == (
        "pointless.csv",
        "points",
    )
    assert metrics["bronze"] == {"n_rows": 13, "missing_points": 2, "missing_dates": 0}
    issues = [
        "dropped",
        "neg_points_found",
        "missing_points",
        "missing_constructor_name",
    ]
    assert [metrics["silver"][name] for name in issues] == [0, 1, 3, 1]
    assert (metrics["gold"]["n_rows"], metrics["reports"]["n_months"]) == (12, 4)

    month_index = spark.read.parquet(warehouse.path(MONTH_INDEX)).collect()
    assert [row.ym for row in month_index] == [
        "2020-01",
        "2020-02",
        "2020-05",
        "2021-01",
    ]
    assert [row.report_key for row in month_index if row.is_latest] == ["top10_2021-01"]
    assert (
        tuples(read_published_leaderboard(warehouse, "2020-05"))
        == EXPECTED_LEADERBOARDS[7:10]
    )

    cutoff_tie_report = run("month-report", "--month", "2020-02", "--top", 2)
    assert (
        tuples(spark.read.parquet(cutoff_tie_report["path"]))
        == EXPECTED_LEADERBOARDS[3:5]
    )
    bars_df = to_chart_bars(get_leaderboard(warehouse.gold.read(), "2021-01", 5), 5)
    assert tuples(bars_df, "bar_pos", "bar_label", "title", "report_key") == [
        (1, "Cèdre", "Top 5 Constructors — 2021-01", "top5_2021-01"),
        (2, "Alder", "Top 5 Constructors — 2021-01", "top5_2021-01"),
    ]

    assert main(["month-report", "--root", warehouse.root, "--month", "2020-03"]) == 1
    assert "no rows for 2020-03" in capsys.readouterr().err


def test_full_refresh_overwrites_tables_only_on_success(raw, warehouse, run, capsys):
    def run_failing_refresh(csv_dir: Path, *flags: str) -> str:
        assert (
            main(
                [
                    "full-refresh",
                    "--csv",
                    str(csv_dir),
                    "--root",
                    warehouse.root,
                    *flags,
                ]
            )
            == 1
        )
        assert [get_parquet_mtimes(table.path) for table in tables] == original_mtimes
        return capsys.readouterr().err

    def copy_without(name: str, *patterns: str) -> Path:
        return shutil.copytree(
            raw, raw.with_name(name), ignore=shutil.ignore_patterns(*patterns)
        )

    valid_dir = copy_without("sound", "pointless*")
    tables = [warehouse.bronze, warehouse.leaderboards]
    run("full-refresh", "--csv", valid_dir, "--strict")
    original_mtimes = [get_parquet_mtimes(table.path) for table in tables]
    assert "1 files lack required columns" in run_failing_refresh(raw, "--strict")
    assert "bronze has rows" in run_failing_refresh(
        copy_without("rejected only", "alder*", "others*")
    )

    # Bronze passes validation here; the unparseable dates are only detected in the month layer.
    (valid_dir / "races.csv").write_text("raceId,date\n1,05.01.2020")
    assert "month_layer has rows" in run_failing_refresh(valid_dir, "--strict-files")
    run("full-refresh", "--csv", valid_dir, "--date-format", "DD.MM.YYYY")
    assert tuples(warehouse.leaderboards.read(), "ym", "points_m") == [
        ("2020-01", points) for points in (10, 15.5, None)
    ]


def test_resume_refresh_reruns_only_incomplete_or_stale_stages(raw, warehouse, run):
    def resume() -> list[int]:
        stage_results = run("resume-refresh", "--csv", raw, "--split-by", "season")
        return [result["run_no"] for result in stage_results.values()]

    with power_cut_while_publishing(warehouse.silver.path):
        resume()
    completed_mtimes = get_parquet_mtimes(warehouse.bronze.path), get_parquet_mtimes(
        warehouse.month_layer.path
    )
    assert resume() == [1, 1, 2, 2, 2]
    assert (
        get_parquet_mtimes(warehouse.bronze.path),
        get_parquet_mtimes(warehouse.month_layer.path),
    ) == completed_mtimes
    assert tuples(warehouse.leaderboards.read()) == EXPECTED_LEADERBOARDS

    all_mtimes = get_parquet_mtimes(warehouse.root)
    assert resume() == [1, 1, 2, 2, 2]
    assert get_parquet_mtimes(warehouse.root) == all_mtimes

    (raw / "constructor_results" / "late.csv").write_text(
        "raceId,constructorId,points\n5,2,1"
    )
    assert resume() == [4, 4, 4, 4, 4]
    assert warehouse.leaderboards.read().count() == len(EXPECTED_LEADERBOARDS) + 1


def test_each_stage_runs_as_standalone_command(raw, warehouse, run):
    assert run("intake", "--csv", raw)["rejected_files"] == 1
    assert run("bronze", "--csv", raw)["intake"]["rejected_files"] == 1
    for stage in ("month-layer", "silver", "gold", "all-reports"):
        run(stage)
    assert tuples(warehouse.leaderboards.read()) == EXPECTED_LEADERBOARDS
    assert run("month-store") == {"n_months": 4}
    assert run("export-history") == {"n_rows": 12}


def test_cli_lists_and_runs_named_queries(spark, small_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "month_index" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        main(["query", "month_index", "--tables", small_dir, "--out", output_path]) == 0
    )
    assert spark.read.parquet(output_path).filter("is_latest").count() == 1
    assert (
        main(
            [
                "query",
                "nonsense",
                "--tables",
                small_dir,
                "--out",
                str(tmp_path / "none"),
            ]
        )
        == 1
    )


def test_feed_and_archive_commands_run_on_parquet_inputs(spark, small_dir, tmp_path):
    table_args = ["--tables", small_dir]
    feed_args = ["--feed", f"{small_dir}/result_updates.parquet"]
    archive_command = [
        "archive-silver",
        "--archive",
        f"{small_dir}/archive_results.parquet",
    ]
    commands_by_output = {
        "quarantine/late_results": [
            ["merge-late", *table_args, *feed_args, "--delivery", "a"]
        ],
        "silver/_deliveries/a.json": [
            ["apply-delivery", *table_args, *feed_args, "--delivery", "a"]
        ],
        "decisions": [["apply-corrections", *table_args, *feed_args]],
        "staging/gold": [
            [
                "backfill",
                *table_args,
                *feed_args,
                "--first",
                "2024-01",
                "--last",
                "2024-12",
            ]
        ],
        "feed_bronze": [
            ["stream", "bronze", *table_args, *feed_args, "--files-per-batch", "1"]
        ],
        "stale_messages": [["monitor", "stale-messages", *feed_args]],
        "score_history": [["score-history", *feed_args]],
        "archive/gold": [archive_command, ["archive-gold"]],
        "consolidated_gold": [["consolidate", *archive_command[1:], *table_args]],
        "gold_changes": [["gold-changes", *table_args, *feed_args]],
    }
    base_warehouse = Warehouse(spark, str(tmp_path / "built"))
    history = History.load(spark, small_dir)
    base_warehouse.silver.replace(history.silver)
    base_warehouse.gold.replace(history.gold)

    def run_and_check_output(output: str) -> bool:
        root = shutil.copytree(base_warehouse.root, tmp_path / output.replace("/", "-"))
        exit_codes = [
            main([*command, "--root", str(root)], spark)
            for command in commands_by_output[output]
        ]
        return not any(exit_codes) and (root / output).exists()

    futures = run_concurrently(
        {output: partial(run_and_check_output, output) for output in commands_by_output}
    )
    assert [output for output, future in futures.items() if not future.result()] == []
