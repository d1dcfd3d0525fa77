"""Test the physical plan properties and workspace behavior that matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import settings
from tillroll.plans import (
    distributions,
    ingestion,
    lines,
    maps,
    quality,
    regression,
    retention,
    sales,
)
from tillroll.retail.cleaning import OutlierRemoval
from tillroll.sources import text_lines
from tillroll.sources.tables import read_lines, read_table
from tillroll.workspace import resolve_output_folder, pin, get_shared_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_predicate_pushdown_and_column_pruning(spark, tiny_data, plan_of):
    plan = plan_of(sales.top_country_metrics(spark, tiny_data))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    for predicate in (
        "IsNotNull(customer_id)",
        "GreaterThan(quantity,0)",
        "GreaterThan(price,0",
    ):
        assert predicate in pushed_filters
    assert (
        "struct<quantity:bigint,price:double,customer_id:bigint,country:string>" in plan
    )


def test_outlier_bounds_are_pushed_down(spark, tiny_data, plan_of):
    plan = plan_of(OutlierRemoval(read_lines(spark, tiny_data)).clean_lines())
    assert "LessThanOrEqual(price," in plan


@pytest.fixture
def scans_of(spark):
    """Return a function that counts an input table's scans when a job is run and materialized."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        jvm_executions = status_store.executionsList().takeRight(50)
        executions = [
            jvm_executions.apply(index) for index in range(jvm_executions.size())
        ]
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    def count_scans(job, data_dir, table):
        previous_plans = get_recent_plans()
        job(spark, data_dir).write.format("noop").mode("append").save()
        new_plans = [
            plan
            for execution_id, plan in get_recent_plans().items()
            if execution_id not in previous_plans
        ]
        return len(re.findall(rf"Location: .*/{table}\.parquet", "".join(new_plans)))

    return count_scans


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (ingestion.read_csv_files, "csv_files", 1),
        (ingestion.infer_csv_schema, "csv_files", 1),
        (lines.split_line_subsets, "invoice_lines", 1),
        (retention.retention_features, "invoice_lines", 2),
        (retention.confusion_counts, "invoice_lines", 2),
        (regression.invoice_features, "invoice_lines", 2),
        (quality.clean_lines_job, "invoice_lines", 3),
    ],
)
def test_input_table_scan_count(tiny_data, scans_of, job, table, scans):
    assert scans_of(job, tiny_data, table) == scans


@pytest.mark.parametrize(
    "query",
    [
        lines.enrich_lines,
        lines.band_lines,
        lines.valid_sales_lines,
        lines.sales_with_country_totals,
        regression.line_revenue_influence,
    ],
)
def test_line_level_results_are_not_shuffled(spark, tiny_data, plan_of, query):
    assert not re.search(r"\bExchange", plan_of(query(spark, tiny_data)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        ingestion.read_csv_files,
        ingestion.infer_csv_schema,
        distributions.invoice_value_density,
        maps.unmapped_markets,
        retention.roc_points,
        regression.order_value_durbin_watson,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tiny_data, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|MapIn", plan_of(query(spark, tiny_data))
    )


def test_parser_codegen_stays_within_jit_method_size_limit(spark, tiny_data, capsys):
    raw_df = read_table(spark, tiny_data, "text_lines")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ingestion.read_csv_files(spark, tiny_data).explain("codegen")
        ingestion.read_workbook_sheets(spark, tiny_data).explain("codegen")
        text_lines.validate_lines(raw_df).explain("codegen")
        text_lines.rejected_lines(raw_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_pin_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = pin(spark.range(10))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 10
    assert resolve_output_folder(spark, None).startswith(get_shared_folder(spark))


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_falls_back_to_warehouse_dir():
    session = make_stub_session("local[2]", {"spark.sql.warehouse.dir": "/tables"})
    assert get_shared_folder(session) == "/tables/checkpoints"
