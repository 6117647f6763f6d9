"""Run all layer jobs in order, either as a full refresh or by resuming an interrupted run."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.errors import EmptyOverwriteError, ScoreboardError
from scoreboard.jobs.ingest import load_delivery, run_ingest_checks
from scoreboard.jobs.layers import run_bronze, run_gold, run_month_layer, run_silver
from scoreboard.jobs.reports import MONTH_INDEX, run_all_reports
from scoreboard.quality.profiles import Report
from scoreboard.sources import files
from scoreboard.sources.csv import Delivery
from scoreboard.sources.inputs import Inputs, InputTables
from scoreboard.sources.publishing import Publication
from scoreboard.sources.table import REFRESH, Table
from scoreboard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables that a refresh writes in addition to each stage's output table.
_AUXILIARY_TABLES = (MONTH_INDEX, "quarantine/month_layer", "quarantine/silver")


class RefreshStopped(ScoreboardError):
    """Raised when a run is deliberately stopped before it replaces a table."""


@dataclass(frozen=True)
class Stage:
    """A job and the table it publishes."""

    name: str
    output: Table
    run: Callable[[], Report]


def build_stages(
    inputs: Inputs, warehouse: Warehouse, strict: bool = False
) -> list[Stage]:
    """Build the five stages of a refresh. Each reads the output of the previous stage."""
    return [
        Stage(
            "bronze",
            warehouse.bronze,
            partial(run_bronze, inputs, warehouse, strict=strict),
        ),
        Stage(
            "month_layer",
            warehouse.month_layer,
            partial(run_month_layer, warehouse, strict=strict),
        ),
        Stage(
            "silver", warehouse.silver, partial(run_silver, warehouse, strict=strict)
        ),
        Stage("gold", warehouse.gold, partial(run_gold, warehouse)),
        Stage("reports", warehouse.leaderboards, partial(run_all_reports, warehouse)),
    ]


def validate_input_files(
    inputs: Inputs,
    warehouse: Warehouse,
    strict: bool = False,
    strict_files: bool = False,
) -> Report:
    """Run the ingest checks on a CSV delivery. Other input types do not need them."""
    if not isinstance(inputs, Delivery):
        return {}
    check_options = {
        "need_all_files": strict or strict_files,
        "need_whole_lines": strict,
    }
    return {"intake": run_ingest_checks(inputs, warehouse, **check_options)}


def run_refresh(
    inputs: Inputs,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    strict_files: bool = False,
) -> Report:
    """Rebuild every layer and report atomically, and return each stage's counters.

    Stages run in a staging directory, so none reads a layer from an earlier run, and nothing is
    replaced until all succeed. `strict_files` fails on rejected files but tolerates invalid rows.
    """
    run_no = _allocate_run_number(warehouse)
    counters = validate_input_files(inputs, warehouse, strict, strict_files)
    target_tables = [stage.output for stage in build_stages(inputs, warehouse)]
    for table in target_tables:
        table.recover()
    table_names = [*(table.spec.name for table in target_tables), *_AUXILIARY_TABLES]
    with Publication(warehouse.spark, warehouse.root, REFRESH).draft(
        table_names
    ) as staging_dir:
        for stage, table in zip(
            build_stages(inputs, replace(warehouse, root=staging_dir), strict),
            target_tables,
        ):
            counters[stage.name] = stage.run()
            if table.has_rows() and not stage.output.has_rows():
                raise EmptyOverwriteError(table.spec.name)
            stage.output.leave_receipt(
                {"run_no": run_no, "counters": counters[stage.name]}
            )
    warehouse.silver.read().createOrReplaceTempView("silver")
    return counters


def run_resumable_refresh(
    inputs: Inputs,
    input_paths: Sequence[str],
    warehouse: Warehouse,
    *,
    strict: bool = False,
) -> Report:
    """Run the stages that are incomplete or whose input files have changed; skip the others.

    Returns each stage's run metadata: the `run_no` that published it, its input fingerprint and
    its counters.
    """
    spark = warehouse.spark
    run_no = _allocate_run_number(warehouse)
    metadata_by_stage = {}
    for stage in build_stages(inputs, warehouse, strict):
        stage.output.recover()
        source_state = {
            "files": files.fingerprint(spark, *input_paths),
            "strict": strict,
        }
        run_metadata = stage.output.receipt()
        if run_metadata and run_metadata.get("source") == source_state:
            log.info("%s: kept from run %s", stage.name, run_metadata["run_no"])
        else:
            ingest_counters = (
                validate_input_files(inputs, warehouse, strict)
                if stage.name == "bronze"
                else {}
            )
            run_metadata = {
                "run_no": run_no,
                "source": source_state,
                "counters": ingest_counters | stage.run(),
            }
            stage.output.leave_receipt(run_metadata)
        metadata_by_stage[stage.name] = run_metadata
        input_paths = [stage.output.path]
    return metadata_by_stage


def _allocate_run_number(warehouse: Warehouse) -> int:
    last_run_path = warehouse.path("state", "last_run.json")
    run_no = (files.read_json(warehouse.spark, last_run_path) or 0) + 1
    files.write_json(warehouse.spark, last_run_path, run_no)
    return run_no


def with_stop_before_publish(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Copy `warehouse` with a hook that stops a run between validating and publishing the table."""

    def stop_if_target(name: str) -> None:
        if name == table_name:
            raise RefreshStopped(f"stopped before {table_name} was replaced")

    return replace(warehouse, before_replace=stop_if_target)


def stage_status(stage: Stage) -> DataFrame:
    """Return the run number, row count and total points of a stage's published output."""
    output_df = stage.output.read()
    return output_df.agg(
        F.lit(stage.name).alias("stage"),
        F.lit(stage.output.receipt()["run_no"]).alias("run_no"),
        F.count("*").alias("n_rows"),
        F.sum("points" if "points" in output_df.columns else "points_m").alias(
            "total_points"
        ),
    )


@query
def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers from the delivered CSV files and return each month's top ten."""
    warehouse = Warehouse.scratch(spark)
    run_refresh(load_delivery(spark, data_dir), warehouse)
    return warehouse.leaderboards.read()


@query
def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the silver stage, resume the run and return each stage's status."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with suppress(RefreshStopped):
        run_resumable_refresh(
            inputs, inputs.paths, with_stop_before_publish(warehouse, "silver")
        )
    run_resumable_refresh(inputs, inputs.paths, warehouse)
    return reduce(
        DataFrame.unionByName, map(stage_status, build_stages(inputs, warehouse))
    )
