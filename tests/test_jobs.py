"""Tests for the build, publish and refresh jobs, verified through their output files."""

import csv
import json
import logging
import os
from dataclasses import replace
from pathlib import Path

import pytest

from marketgrain import (
    MissingInputError,
    ModelSql,
    OutputFolder,
    PublishedReports,
    RepeatedKeyError,
    SourceFolder,
    StoredModel,
    build_model,
    full_refresh,
    publish_reports,
)
from marketgrain.cli import main
from marketgrain.dashboard.interactive import dashboard
from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.store import store_tables
from marketgrain.plans import refresh
from marketgrain.plans.build import reload_table
from marketgrain.plans.statements import split_script
from marketgrain.reports import delivery, payments
from marketgrain.reports.catalog import PUBLISHABLE_REPORTS, REPORTS
from marketgrain.reports.published import leaderboards
from marketgrain.sources.schemas import FILE_STEMS, SOURCE_SCHEMAS
from marketgrain.sources.table_sets import TableSet, export_path
from tests.builders import (
    generate_dirty_marketplace,
    item,
    make_model,
    order,
    product,
    make_sources,
    write_sources,
)
from tests.compare import assert_rows_equal

ROWS = generate_dirty_marketplace()


def read_csv_rows(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_report_rows(spark, output, name):
    return read_csv_rows(TableSet(spark, output.reports).path(name))


def fail(*_):
    raise RuntimeError("stopped")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the nine sources as CSV files with reordered columns, simulating an export from another tool."""
    folder = tmp_path_factory.mktemp("delivery")
    for name, schema in SOURCE_SCHEMAS.items():
        with open(
            folder / f"{FILE_STEMS[name]}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, sorted(schema))
            writer.writeheader()
            writer.writerows(ROWS[name])
    return SourceFolder(str(folder), "csv")


@pytest.fixture(scope="module")
def output(spark, source, tmp_path_factory):
    """Return the output folder of a refresh that failed partway through the reports stage and was then resumed."""
    folder = OutputFolder(str(tmp_path_factory.mktemp("output")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(
            refresh,
            "publish_reports",
            lambda *args: fail(publish_reports(*args, ["monthly_sales"])),
        )
        full_refresh(spark, source, folder)
    assert full_refresh(spark, source, folder) == ["reports", "dashboard"]
    return folder


def test_published_totals_reconcile_with_sources(spark, output):
    delivered = {
        row["order_id"]: row["customer_id"]
        for row in ROWS["orders"]
        if row["order_status"] == "delivered"
    }
    customer_ids = {row["customer_id"] for row in ROWS["customers"]}
    sales = [
        (row["order_id"], float(row["price"] or 0))
        for row in ROWS["items"]
        if row["order_id"] in delivered
    ]
    sales_with_customer = [
        (order_id, price)
        for order_id, price in sales
        if delivered[order_id] in customer_ids
    ]
    assert dict(
        PublishedReports(spark, output.reports).reconciliation().collect()
    ) == pytest.approx(
        {
            "revenue_by_month": sum(price for _, price in sales),
            "revenue_by_category": sum(price for _, price in sales),
            "revenue_by_state": sum(price for _, price in sales_with_customer),
            "orders_by_month": len(dict(sales)),
            "orders_by_state": len(dict(sales_with_customer)),
            "orders_by_delivery_result": len(ROWS["orders"]),
            "orders_by_review_score": len({row["order_id"] for row in ROWS["reviews"]}),
            "records_by_payment_type": len(ROWS["payments"]),
        },
        abs=0.001,
    )


def test_completed_stages_are_skipped_until_source_changes(
    spark, source, tmp_path, monkeypatch
):
    for step in ("build_model", "publish_reports", "export_json", "StoredModel"):
        monkeypatch.setattr(refresh, step, lambda *_: None)
    folder = OutputFolder(str(tmp_path))
    assert full_refresh(spark, source, folder, through="model") == ["model"]
    assert full_refresh(spark, source, folder) == ["reports", "dashboard"]
    assert full_refresh(spark, source, folder) == []
    assert full_refresh(spark, source, folder, through="model", force=True) == ["model"]
    assert full_refresh(spark, source, folder) == ["reports", "dashboard"]
    os.utime(source.location("sellers"), (1e9, 1e9))
    assert full_refresh(spark, source, folder) == ["model", "reports", "dashboard"]


def test_every_table_is_stored_and_exported(spark, output):
    model = StoredModel(spark, output.model)
    assert set(model.schemas) == {
        *MODEL_SCHEMAS,
        "data_quality_audit",
        "relationship_checks",
    }
    for name in model.schemas:
        assert (
            len(read_csv_rows(export_path(spark, f"{output.model}/csv", name)))
            == model[name].count()
        )
    for name in ("fact_orders", "fact_reviews", "dim_date"):
        assert_rows_equal(reload_table(spark, f"{output.model}/csv", name), model[name])


def test_duplicate_key_fails_build_before_writing(spark, tmp_path):
    invalid_dir = write_sources(
        tmp_path / "in", orders=[order("o1")] * 2, products=[product()] * 2
    )
    with pytest.raises(RepeatedKeyError, match="orders.order_id.*products.product_id"):
        build_model(spark, SourceFolder(invalid_dir), str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


def test_failed_publish_preserves_previous_report_set(spark, tmp_path, monkeypatch):
    names = ["monthly_sales", "category_sales"]

    def publish(price):
        publish_reports(
            make_model(spark, orders=[order("o1")], items=[item("o1", price)]),
            str(tmp_path),
            names,
        )

    def read_control_totals():
        return {
            row.control_total
            for row in PublishedReports(spark, str(tmp_path), names)
            .control_totals()
            .collect()
        }

    publish(1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(
            PUBLISHABLE_REPORTS, names[1], replace(REPORTS[names[1]], compute=fail)
        )
        publish(2)
    assert read_control_totals() == {1}
    publish(3)
    assert read_control_totals() == {3}


def test_reports_from_shared_table_match_standalone_reports(spark, output):
    model = StoredModel(spark, output.model)
    reports = PublishedReports(spark, output.reports)
    for name, report in REPORTS.items():
        assert_rows_equal(reports[name], report.compute(model))


def test_report_files_are_sorted(spark, output):
    states = read_report_rows(spark, output, "state_sales")
    assert read_report_rows(spark, output, "region_sales") == states != []
    revenues = [float(row["product_revenue"]) for row in states]
    assert revenues == sorted(revenues, reverse=True)
    months = [row["month"] for row in read_report_rows(spark, output, "monthly_sales")]
    assert months == sorted(months)


def test_json_export_preserves_numbers_nulls_and_accents(spark, output):
    folder = Path(export_path(spark, output.dashboard, "category_sales"))
    lines = "".join(path.read_text("utf-8") for path in folder.glob("*.json"))
    records = [json.loads(line) for line in lines.splitlines()]
    assert {None, 'L\'Été, "X"\nY'} <= {record["category"] for record in records}
    assert all(isinstance(record["orders"], int) for record in records)


def test_dashboard_falls_back_to_published_reports(spark, output, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        panels = dashboard(spark, str(tmp_path), output.reports).collect()
    assert "no filter applies" in caplog.text
    revenue = float(
        read_report_rows(spark, output, "dashboard_metrics")[0]["product_revenue"]
    )
    assert ("kpi", "revenue", revenue) in panels and len(
        {row.panel for row in panels}
    ) == 9
    assert ("kpi", "customers", None) in panels
    assert {"5", "2.5"} <= {row.label for row in panels if row.panel == "review_scores"}


def test_error_lists_all_missing_reports(spark, tmp_path):
    publish_reports(
        make_model(spark, orders=[order("o1")], items=[item("o1", 1)]),
        str(tmp_path),
        ["monthly_sales"],
    )
    (tmp_path / "top_products").mkdir()
    missing_pattern = (
        "dashboard_metrics, category_sales, top_products, .*, category_delivery"
    )
    with pytest.raises(MissingInputError, match=missing_pattern):
        leaderboards(spark, str(tmp_path))


def test_sql_analyses_match_reports(spark, output):
    model = StoredModel(spark, output.model)
    reports = {name: report.compute for name, report in REPORTS.items()}
    reports |= {
        "delivery_kpis": delivery.delivery_kpis,
        "installment_patterns": payments.installment_patterns,
    }
    analyses = ModelSql(model).standard_analyses()
    assert len(analyses) == 10
    for name, actual in analyses.items():
        expected = reports[name](model)
        assert actual.dtypes == expected.dtypes
        assert_rows_equal(
            actual,
            (
                expected.dropna(subset="category")
                if name == "category_sales"
                else expected
            ),
        )


def test_query_parameters_prevent_sql_injection(spark, output):
    sql = ModelSql(StoredModel(spark, output.model))
    # The SQL injection payload is synthetic test data.
    assert (
        sql.query(
            "SELECT count(*) FROM fact_orders WHERE order_id = ?", ["x' OR '1'='1"]
        ).first()[0]
        == 0
    )
    assert (
        sql.query(
            "SELECT count(*) FROM fact_orders WHERE order_id = :id", {"id": "o1"}
        ).first()[0]
        == 1
    )


def test_queries_on_two_open_models_are_isolated(spark, output, tmp_path):
    small_model = store_tables(
        make_sources(spark, orders=[order("o1")]), str(tmp_path), ["fact_orders"]
    )
    clients = [
        ModelSql(model) for model in (small_model, StoredModel(spark, output.model))
    ]
    assert [
        sql.query("SELECT count(*) FROM fact_orders").first()[0] for sql in clients
    ] == [1, len(ROWS["orders"])]
    assert clients[0].query("SELECT * FROM fact_orders").columns == list(
        MODEL_SCHEMAS["fact_orders"]
    )
    assert not spark.catalog.tableExists("fact_orders")


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    script = "-- name: first\nSELECT ';', 'it\\'s;' AS `a;b`; /* ; */ SELECT 2 -- don't;\n;; -- the end"
    assert split_script(script) == {
        "first": "-- name: first\nSELECT ';', 'it\\'s;' AS `a;b`",
        "statement_2": "/* ; */ SELECT 2 -- don't;",
    }
    with pytest.raises(ValueError, match="Two statements"):
        split_script("-- name: a\nSELECT 1;\n-- name: a\nSELECT 2")


@pytest.mark.parametrize(
    ("commands", "printed"),
    [
        (["audit {parquet} {tmp}"], "items_without_order"),
        (["load-records {parquet} {tmp} items"], "field_count"),
        (["leaderboards {reports}"], "slowest_categories"),
        (
            ["dashboard {model} {reports} --statuses --first-month 2024-01"],
            "|orders   |0.0",
        ),
        (["sql {model} VALUES(upper(?)) bound"], "BOUND"),
        (["query delivery_kpis {parquet}"], "late_pct"),
        (
            [
                "ingest {parquet} {tmp}/in",
                "stream {tmp}/in/v000001 {tmp}/job reviews_by_order --file reviews=reviews",
            ],
            "review_records",
        ),
        (
            [
                "experience {model} --states ZR --statuses delivered --last-month 2023-12"
            ],
            "|top_products|p0",
        ),
        (["published-dashboard {reports}"], "|kpi "),
        (
            [
                "pages {model} {tmp} --first-day 2023-02-01 --states TL --highest-score 2"
            ],
            "|state   |TL ",
        ),
        (["locate {reports}"], "/region_sales"),
        (
            [
                "refresh-sales {parquet} {model} {tmp}",
                "refresh-months {parquet} {model} {tmp}",
            ],
            "product_sales",
        ),
        (["status-history {parquet} {tmp} --as-of 2024-03-08"], "period_number"),
        (
            [
                "merge-updates {parquet} {model} {tmp}",
                "measures {model} --current-orders {tmp}",
            ],
            "|{n} ",
        ),
    ],
    ids=lambda value: value[0].split()[0] if isinstance(value, list) else "",
)
@pytest.mark.usefixtures("spark")
def test_cli_commands_run_jobs(
    output, awkward_dir, tmp_path, capsys, commands, printed
):
    for command in commands:
        line = command.format(
            parquet=awkward_dir,
            model=output.model,
            reports=output.reports,
            tmp=tmp_path,
        )
        assert main(line.split()) == 0
    current_order_count = len(
        {row["order_id"] for row in ROWS["orders"] + ROWS["order_updates"]}
    )
    assert printed.format(n=current_order_count) in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_writes_results_and_reports_errors(output, tmp_path, capsys):
    arguments = [
        "--measures",
        "orders",
        "--by",
        "order_id",
        "--where",
        "order_id=o0,o1",
        "--where",
        "year=2024..",
    ]
    assert main(["measures", output.model, *arguments, "--output", str(tmp_path)]) == 0
    assert {"order_id": "o0", "orders": "1"} in read_csv_rows(
        tmp_path / "v000001" / "measures"
    )
    assert (
        main(["sql", output.model, "VALUES (1)", "--output", str(tmp_path / "twice")])
        == 0
    )
    assert (
        main(["sql", output.model, "VALUES (2)", "--output", str(tmp_path / "twice")])
        == 0
    )
    capsys.readouterr()
    assert main(["superseded", str(tmp_path / "twice")]) == 0
    assert [
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()
    ] == ["v000001"]
    assert main(["publish", str(tmp_path), str(tmp_path)]) == 1
    assert "No finished model" in capsys.readouterr().err
