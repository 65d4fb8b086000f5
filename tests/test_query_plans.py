"""Test query plan properties that matter at scale: predicate pushdown, few shuffles and pre-shuffle limits."""

import re

import pytest

from roadtally.cli import discover_jobs
from roadtally.marts import features, staging, tables
from roadtally.sources.deliveries import Deliveries
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda job: physical_plan(discover_jobs()[job](spark, small_dir))


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [(features.feature_matrix, 1), (staging.monthly_traffic, 2)],
)
def test_marts_scan_once_and_shuffle_only_wide_rows(spark, small_dir, build, shuffles):
    plan = physical_plan(build(read_table(spark, small_dir, "annual_results")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert plan.find("Generate") < plan.find("Exchange")


def test_regional_reports_push_down_filters_and_prune_columns(plan_of):
    plan = plan_of("dq_region_inventory")
    pushed_filters = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]
    assert (
        "EqualTo(metric_type,ADT)" in pushed_filters and "In(canton" in pushed_filters
    )
    assert (
        "struct<station_id:bigint,canton:string,road:string,metric_type:string,annual_avg:double>"
        in plan
    )


def test_canton_station_months_pushes_down_canton_and_metric_filters(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema", plan_of("canton_station_months")
    )[1]
    assert (
        "EqualTo(metric_type,ADT)" in pushed_filters
        and "EqualTo(canton,VD)" in pushed_filters
        and "Or(" not in pushed_filters
    )


def test_fact_table_reads_prune_partitions_by_metric(spark, small_dir):
    warehouse = Warehouse.open(spark, raw_dir=small_dir)
    stored_df = tables.build_monthly(warehouse)
    assert spark.table(f"scratch_{tables.MONTHLY_TABLE}").columns == stored_df.columns
    plan = physical_plan(tables.read_stored_readings(warehouse))
    assert re.search(r"PartitionFilters: \[[^]]*metric_type#\d+ = ADT\)", plan)
    plan = physical_plan(features.feature_matrix(tables.staged_bulletin(warehouse)))
    assert re.search(
        r"PartitionFilters: \[metric_type#\d+ IN \(ADT,ADT HGV,AWT\)", plan
    )


def test_worst_forecasts_are_limited_before_the_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 3, Partial",
        plan_of("worst_forecasts"),
    )


@pytest.mark.parametrize(
    "job",
    [
        "dq_top_canton_stations",
        "fill_missing_months",
        "outage_periods",
        "model_version_comparison",
        "dashboard_rollup",
    ],
)
def test_plan_has_no_cartesian_product_single_partition_or_python_udf(plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_of(job)
    )


def test_files_of_other_kinds_are_never_opened(spark, tmp_path):
    for name in ("annual.csv", "legend.csv"):
        (tmp_path / name).write_text("a line")
    # Write an invalid checksum file so that Hadoop fails as soon as legend.csv is read.
    (tmp_path / ".legend.csv.crc").write_bytes(
        b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x00"
    )
    deliveries = Deliveries(spark, str(tmp_path))
    assert deliveries.lines(deliveries.of_kind("annual")).count() == 1
    with pytest.raises(Exception, match="legend.csv"):
        deliveries.lines(deliveries.files())
