"""Tests for the shuffle and write overhead of a refresh, excluding the model build."""

import gzip
from pathlib import Path

from marketgrain import Model, SourceFolder, Sources, publish_reports
from marketgrain.model import grains
from marketgrain.model.store import store_tables
from marketgrain.reports import published
from marketgrain.reports.catalog import REPORT_TABLES, REPORTS
from marketgrain.session import temporary_options
from marketgrain.sources.csv_files import write_csv
from marketgrain.sources.schemas import FILE_STEMS, SOURCE_SCHEMAS
from tests.builders import review, make_sources
from tests.compare import assert_rows_equal
from tests.test_physical_plans import NO_BROADCAST_CONF, plan


def test_publishing_from_stored_model_does_not_shuffle_on_order_id(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []

    def capture_plans(write_fn):
        def wrapper(df, *args):
            plans.append(plan(df))
            return write_fn(df, *args)

        return wrapper

    monkeypatch.setattr(published, "write_csv", capture_plans(published.write_csv))
    monkeypatch.setattr(grains, "materialize", capture_plans(grains.materialize))
    monkeypatch.setattr("marketgrain.model.store.plan_buckets", lambda _: 3)
    stored_model = store_tables(
        Sources.from_folder(spark, awkward_dir), str(tmp_path / "model"), REPORT_TABLES
    )
    with temporary_options(spark, NO_BROADCAST_CONF):
        reports = publish_reports(stored_model, str(tmp_path / "reports"))

    exchanges = [
        line
        for plan_text in plans
        for line in plan_text.splitlines()
        if "Exchange" in line
    ]
    assert exchanges and not [line for line in exchanges if "order_id" in line]
    derived_model = Model.from_folder(spark, awkward_dir)
    for name, report in REPORTS.items():
        assert_rows_equal(reports[name], report.compute(derived_model))


def test_gzipped_csv_is_materialized_as_zstd_scratch_tables(spark, tmp_path):
    # The review message is synthetic test data.
    sources = make_sources(
        spark, reviews=[review("o1", 5, message='two\n"lines"'), review("o2", 1)]
    )
    for name in SOURCE_SCHEMAS:
        write_csv(
            sources[name], str(tmp_path), f"{FILE_STEMS[name]}.csv", compression="gzip"
        )
    source_folder = SourceFolder(str(tmp_path), "csv")
    assert gzip.decompress(
        next(Path(source_folder.location("reviews")).glob("*.gz")).read_bytes()
    ).startswith(b"review_id,")

    reviews_df = source_folder.load(spark).reviews
    assert_rows_equal(reviews_df, sources.reviews)
    assert {file.split(".")[-2] for file in reviews_df.inputFiles()} == {"zstd"}
