"""Tests for CSV files and records, source folders, scratch space and keyed tables. All malformed data is synthetic."""

import csv
import random
import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketgrain import (
    InputError,
    MissingInputError,
    SourceFolder,
    Sources,
    scratch_space,
)
from marketgrain.session import map_concurrently, temporary_options
from marketgrain.sources.csv_files import read_csv, read_exact_csv, write_csv
from marketgrain.sources.csv_records import load_records
from marketgrain.sources.deliveries import ingest_delivery
from marketgrain.sources.files import MANIFESTS, read_manifest, update_manifest
from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.scratch import checkpoint_root, materialize
from marketgrain.sources.stored_lookup import BucketedLookup
from marketgrain.sources.table_sets import TableSet, export_path
from tests.builders import make_df, make_sources
from tests.compare import assert_rows_equal

STRING_SCHEMA = {"id": "string", "a": "string", "b": "string"}
WITH_BLOCK_SIZES = pytest.mark.usefixtures("block_size")


@pytest.fixture(params=["128m", "7"], ids=["whole", "split"])
def block_size(request, spark):
    with temporary_options(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def generate_random_rows(
    count,
    pieces=("a", " ", ",", '"', "\\", "\n", "\r", "\r\n", "#", "😀", "\t", "\x00"),
):
    rng = random.Random(4)
    return [
        (
            str(n),
            *("".join(rng.choices(pieces, k=rng.randrange(6))) or None for _ in "ab"),
        )
        for n in range(count)
    ]


def write_file(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rows = [*generate_random_rows(3000), ("long", 'x"\n' * 100_000, None)]
    path = write_csv(
        spark.createDataFrame([*rows, ("blanks", "", "NA")], list(STRING_SCHEMA)),
        str(tmp_path),
        "texts",
    )
    assert_rows_equal(
        read_exact_csv(spark, path, STRING_SCHEMA), [*rows, ("blanks", "", "NA")]
    )
    assert_rows_equal(
        read_csv(spark, path, STRING_SCHEMA), [*rows, ("blanks", None, None)]
    )


@pytest.mark.usefixtures("daylight_saving")
def test_write_csv_produces_plain_csv_and_never_overwrites(spark, tmp_path):
    df = spark.sql(
        """SELECT ' a"b' t, TIMESTAMP_NTZ '2024-03-10 02:30:00' at, 13221498.11d sum, int(NULL) n"""
    )
    path = Path(write_csv(df, str(tmp_path), "table"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(9), str(tmp_path), "table")
    contents = [file.read_text() for file in path.glob("*.csv")]
    assert contents == ['t,at,sum,n\n" a""b",2024-03-10 02:30:00,13221498.11,\n']


@WITH_BLOCK_SIZES
@pytest.mark.parametrize("city", ["Oslo", "Os\nlo"])
def test_columns_are_resolved_by_header_name(spark, tmp_path, city):
    path = tmp_path / "places.csv"
    path.write_text(
        f'\ufeffn,extra,zip,city\n1,x,00409,"{city}"\n\nmany,x,N/A\n', encoding="utf-8"
    )
    places_df = read_csv(
        spark, str(path), {"zip": "string", "city": "string", "n": "int"}
    )
    assert_rows_equal(places_df, [("00409", city, 1), (None, None, None)])
    assert places_df.count() == 2
    with pytest.raises(MissingInputError, match="lacks the columns: id, a, b"):
        read_csv(spark, str(path), STRING_SCHEMA)


@WITH_BLOCK_SIZES
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_unnamed_index_column_preserves_line_breaks(spark, tmp_path, line_end):
    row = ("1", "x\r\ny", "x\ny")
    path = write_file(
        tmp_path / "export.csv",
        [["", *STRING_SCHEMA, "no. of rows"], ["0", *row, "1"]],
        line_end,
    )
    assert_rows_equal(read_csv(spark, path, STRING_SCHEMA), [row])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_parsed_across_input_splits(spark, tmp_path, line_end):
    rows = [
        *generate_random_rows(1500),
        ("spans blocks", "line,\n\n" * 3000, "x"),
        ("id", "a", "b"),
    ]
    path = write_file(tmp_path / "large.csv", [STRING_SCHEMA, *rows], line_end)
    with temporary_options(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert_rows_equal(read_csv(spark, path, STRING_SCHEMA), rows)


def test_large_csv_of_single_line_records_is_split_into_partitions(spark, tmp_path):
    rows = generate_random_rows(1500, pieces=("a", ",", '"', " "))
    path = write_file(tmp_path / "large.csv", [STRING_SCHEMA, *rows])
    with temporary_options(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, path, STRING_SCHEMA)
        assert df.rdd.getNumPartitions() > 3
        assert_rows_equal(df, rows)


@WITH_BLOCK_SIZES
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path):
    path = tmp_path / "inches.csv"
    path.write_text('id,a,b\n1,5" disk,x\n2,plain,y\n3,7" single,z\n')
    expected = [("1", '5" disk', "x"), ("2", "plain", "y"), ("3", '7" single', "z")]
    assert_rows_equal(read_csv(spark, str(path), STRING_SCHEMA), expected)


@WITH_BLOCK_SIZES
@pytest.mark.parametrize(
    "more",
    [{}, {'5" x,"l1\nl2",6" y\n': ('5" x', "l1\nl2", '6" y')}],
    ids=["lines", "joined"],
)
def test_irregular_records_parse_consistently_across_split_sizes(spark, tmp_path, more):
    records = {
        "1,x,y\r\n": ("1", "x", "y"),
        "2,x\ry,z\n": ("2", "x\ry", "z"),
        "   \n": None,
        '3,"x" and "y",z\n': ("3", '"x" and "y"', "z"),
        **more,
        '4,,"no line end"': ("4", None, "no line end"),
    }
    (tmp_path / "irregular.csv").write_bytes("".join(["id,a,b\n", *records]).encode())
    assert_rows_equal(
        read_csv(spark, str(tmp_path), STRING_SCHEMA), filter(None, records.values())
    )


def test_multiline_csv_with_unescaped_quotes_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(7)
    fields = [
        '5" disk',
        'a""',
        "plain",
        '"\n"',
        '",\n,""\n"',
        '"\n\n' + "long\n" * 200 + '"',
    ]
    text = "id,a,b\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + "\n" for _ in range(60)
    )
    (tmp_path / "mixed.csv").write_text(text)
    with temporary_options(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_csv(spark, str(tmp_path), STRING_SCHEMA)
    assert len(df.inputFiles()) > 20
    assert_rows_equal(df, list(csv.reader(text.splitlines(keepends=True)))[1:])


@pytest.mark.parametrize(
    ("ending", "limit"),
    [("", 1 << 20), ('9,"quoted",z\n', 1 << 20), ('9,five",z\n', 1000)],
    ids=["never closed", "closed by a later field", "closed too late"],
)
@pytest.mark.parametrize("block", ["128m", "2k"])
def test_unclosed_quote_error_identifies_record(spark, tmp_path, ending, limit, block):
    (tmp_path / "broken.csv").write_text(
        'id,a,b\n1,"oops,z\n' + "2,x,y\n" * 1000 + ending
    )
    with temporary_options(spark, {"spark.sql.files.maxPartitionBytes": block}):
        with pytest.raises(
            InputError,
            match="""broken.csv has an unclosed quote in the record starting '1,"oops""",
        ):
            read_csv(spark, str(tmp_path), STRING_SCHEMA, max_record_bytes=limit)


@WITH_BLOCK_SIZES
@pytest.mark.parametrize("text", ["x", "x\ny"])
def test_read_csv_fails_on_record_with_too_many_fields(spark, tmp_path, text):
    path = write_file(
        tmp_path / "slipped.csv",
        [STRING_SCHEMA, ["1", text, "z"], ["2", "12", "90", "z"]],
    )
    with pytest.raises(Exception, match="too many fields in a record starting 2"):
        read_csv(spark, path, STRING_SCHEMA).collect()


@WITH_BLOCK_SIZES
def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "one.csv", [["id", "a", "b"], ["1", "x\ny", "z"]])
    write_file(tmp_path / "two.csv", [["id", "b", "a"], ["2", "z", "x"]])
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), STRING_SCHEMA).collect()


def test_load_records_parses_accepted_rows_and_preserves_rejected_raw_text(
    spark, tmp_path
):
    raw_records = [
        'o1,1,"p,""1""",NA,2024-02-30 00:00:00,"12,90",3.5',
        "o2,2",
        "o3,1,p,s,,12,90,3.5",
        "o4,1,p,s,,1,2,",
        "",
    ]
    records = [
        {"record_id": n, "source_name": "items", "record_text": text}
        for n, text in enumerate(raw_records)
    ]
    records.append({"record_id": 9, "source_name": "orders", "record_text": "other"})
    for _ in range(2):
        load_result = load_records(
            make_df(spark, "csv_records", records), "items", str(tmp_path)
        )
    assert_rows_equal(
        load_result.accepted,
        [
            (0, "o1", 1, 'p,"1"', None, None, None, Decimal("3.50")),
            (1, "o2", 2, *[None] * 5),
            (4, *[None] * 7),
        ],
    )
    rejected_df = spark.read.parquet(
        export_path(spark, str(tmp_path), "items_rejected")
    )
    assert_rows_equal(rejected_df, [(2, raw_records[2], 8), (3, raw_records[3], 8)])
    assert_rows_equal(
        load_result.outcome().where("rejected"),
        [(2, True, *[None] * 7), (3, True, *[None] * 7)],
    )


def test_ingest_delivery_reconciles_value_counts_and_recovers_from_failed_rerun(
    spark, tmp_path
):
    raw_records = [
        '00409,-1.5,NA,"Oslo, é"',
        "409,2.25,5d,,KV",
        "1,2,3,a,b,",
        "409,2.25,5d,,KV",
    ]
    records = [
        {"record_id": n, "source_name": "geolocation", "record_text": text}
        for n, text in enumerate(raw_records)
    ]
    sources = make_sources(spark, csv_extra_records=records)
    feeds = {"geolocation": "csv_extra_records"}
    expected = [
        ("geolocation_zip_code_prefix", 4, 1, 0, 0, 3, 11.0),
        ("geolocation_lat", 4, 1, 0, 0, 3, 3.0),
        ("geolocation_lng", 4, 1, 1, 2, 0, None),
        ("geolocation_city", 4, 1, 2, 0, 1, 7.0),
        ("geolocation_state", 4, 1, 1, 0, 2, 4.0),
    ]
    assert_rows_equal(
        ingest_delivery(sources, str(tmp_path), feeds).drop("source_name"), expected
    )
    incomplete_sources = Sources.from_frames(
        spark, {"csv_extra_records": make_df(spark, "csv_extra_records")}
    )
    with pytest.raises(MissingInputError):
        ingest_delivery(
            incomplete_sources, str(tmp_path), feeds | {"orders": "csv_records"}
        )
    assert (
        spark.read.parquet(TableSet(spark, str(tmp_path)).path("geolocation")).count()
        == 3
    )
    assert_rows_equal(
        ingest_delivery(sources, str(tmp_path), feeds).drop("source_name"), expected
    )


def test_error_lists_all_missing_sources(spark, tmp_path):
    (tmp_path / "sales.csv").touch()
    folder = SourceFolder(str(tmp_path), "csv", {"orders": "sales.csv"})
    with pytest.raises(
        MissingInputError,
        match=r"items \(.*order_items.csv\), sellers \(.*sellers.csv\)$",
    ):
        folder.require(spark, ["orders", "items", "sellers"])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        checkpoint_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3), "test")
    with scratch_space(spark):
        scoped_df = map_concurrently(
            spark, lambda num_rows: materialize(spark.range(num_rows), "test"), [4]
        )[4]
        files = [Path(file.removeprefix("file:")) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == materialize(existing_df, "test").count() == 3


def test_bucketed_lookup_prunes_buckets_by_batch_keys(spark):
    lookup = BucketedLookup(
        spark.range(2_000).selectExpr("id", "-id AS value"), "id", rows_per_bucket=100
    )
    matched_df = lookup.near(spark.range(7, 8))
    assert_rows_equal(matched_df, [(7, -7)])
    assert re.search(
        r"PartitionFilters: \[.*_bucket#\w+ = \d+",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_cluster_session_requires_checkpoint_dir():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        checkpoint_root(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        checkpoint_root(make_mock_session({}))


def test_local_session_creates_checkpoint_dir_only_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert checkpoint_root(session) == checkpoint_root(session) == checkpoint_dirs[1]
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[1]).is_dir()


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    assert read_manifest(spark, str(tmp_path / "absent")) == {}
    update_manifest(spark, str(tmp_path), name="é")
    (tmp_path / MANIFESTS[1]).write_text('{"version": 1, "entries": {"na')
    assert read_manifest(spark, str(tmp_path)) == {"name": "é"}
    for number in range(3):
        update_manifest(spark, str(tmp_path), number=number)
        assert read_manifest(spark, str(tmp_path)) == {"name": "é", "number": number}


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor):
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [0.5, 1.0]


def test_keyed_table_upserts_compacts_and_skips_replayed_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"value": "bigint", "key": "bigint"}, "key", max_pending=2
    )
    expected_states = [{}]
    for batch_id in range(6):
        batch_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id AS key", f"bigint(nullif({batch_id}, 4)) AS value"
        )
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df.withColumn("value", -batch_df.key), batch_id)
        expected_states.append(expected_states[-1] | dict(batch_df.collect()))
    assert (
        dict(table.read().select("key", "value").collect()) == expected_states[6]
        and table.read().count() == 8
    )
    assert (
        dict(table.read(before=3).select("key", "value").collect())
        == expected_states[3]
    )
    assert table.read(before=0).isEmpty()
    superseded = [
        Path(folder).name.lstrip("0") for folder in table.superseded_folders()
    ]
    assert superseded == ["-snapshot", "1-changes", "2-changes", "3-changes"]


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "value": "string"}, "id", max_pending=2
    )
    table.upsert(spark.range(20_000).selectExpr("id", "md5(string(id)) AS value"), 0)
    for batch_id in range(1, 7):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"'{batch_id}' AS value"
            ),
            batch_id,
        )
    assert [
        len(list(tmp_path.glob(f"*-{kind}"))) for kind in ("snapshot", "merged")
    ] == [1, 2]
    assert_rows_equal(
        table.read().where("length(value) = 1"),
        [(n, str(min(n, 6))) for n in range(1, 8)],
    )
    assert table.read().count() == 20_000
    assert len(table.superseded_folders()) == 6


def test_keyed_table_ignores_partially_written_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, "id")
    table.upsert(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"), 1
        )
    assert table.read().count() == 2 and table.next_batch() == 1
    table.upsert(spark.range(9), 1)
    assert table.read().count() == 9
