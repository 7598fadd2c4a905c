from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from riskframe.plans.ingestion import load_csv_files
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.landing import load_lines
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, replace_table
from tests.support import NAN, assert_same_table, make_df, rows

MIDWAY_FAILURE_EXPR = "if(id < 50, 'new', raise_error('made-up failure')) AS value"


def test_write_overwrites_existing_table(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    assert not folder.has("numbers")
    folder.write("numbers", spark.range(9))
    folder.write("numbers", spark.range(2))
    assert folder.has("numbers")
    assert rows(folder.read("numbers")) == [(0,), (1,)]


@pytest.mark.parametrize("store", [replace_table])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, store):
    (tmp_path / "minutes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "minutes.txt"):
        with pytest.raises(FileExistsError):
            store(spark.range(1), str(target))
    assert (tmp_path / "minutes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["", "..", "../up", "/root", "a*b", "_hidden", "~2e~"])
def test_table_names_cannot_cause_path_traversal(spark, tmp_path, name):
    path = Path(TableFolder(spark, tmp_path).path(name))
    assert path.parent == tmp_path
    assert not path.name.startswith((".", "_"))


def test_raw_tables_lowercase_column_names_and_convert_nan_to_null(spark, tmp_path):
    TableFolder(spark, tmp_path).write(
        "bureau", spark.createDataFrame([(1, NAN)], "ID int, AMT double")
    )
    assert RawTables(spark, tmp_path).bureau.first().asDict() == {"id": 1, "amt": None}


def test_csv_files_load_in_parallel_and_overwrite_existing_tables(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = TableFolder(spark, tmp_path / "tables")
    landing_dir.mkdir()
    # The malformed lines are synthetic test data.
    lines = [
        "id,late,flag",
        *(f"{i},{i},N" for i in range(3000)),
        "id,late,flag",
        '1,"open',
        "7,0.5,y",
    ]
    (landing_dir / "pay ments+1.csv").write_text(
        "\N{BYTE ORDER MARK}" + "\r\n".join(lines)
    )
    (landing_dir / "long.csv").write_text('note\n"' + '""x' * 30_000 + '"\n')
    (landing_dir / "notes.txt").write_text("id\n1\n")
    output.write("long", spark.range(5))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        report_df = load_csv_files(spark, str(landing_dir), output.root)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(report_df) == [
        ("long", "note", 1, "string", 1, 0, 0, 60_000),
        ("pay ments+1", "flag", 3, "boolean", 3001, 1, 0, 1),
        ("pay ments+1", "id", 1, "bigint", 3001, 1, 0, 4_498_507),
        ("pay ments+1", "late", 2, "double", 3001, 1, 0, 4_498_500.5),
    ]
    rejected_df = TableFolder(spark, output.subfolder("rejected")).read("lines")
    assert rows(rejected_df, "file_name", "line_text") == [
        ("pay ments+1.csv", '1,"open')
    ]


def test_short_lines_are_loaded_only_if_well_formed_csv(spark, tmp_path):
    texts = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    field_values = {
        '"' + text.replace('"', '""') + '"': text for text in texts if len(text) <= 4
    }
    field_values |= {text: text for text in texts if set(text) <= {"a"}}
    valid = {
        f"{a},{b}": (field_values[a] or None, field_values[b] or None)
        for a in field_values
        for b in field_values
    }

    lines = [
        ("pairs.csv", line_id, text) for line_id, text in enumerate(["x,y", *texts])
    ]
    schema = "file_name string, line_id bigint, line_text string"
    loaded = load_lines(make_df(spark, schema, *lines), TableFolder(spark, tmp_path))
    assert Counter(rows(loaded.tables["pairs"])) == Counter(
        valid[text] for text in texts if text in valid
    )
    assert rows(loaded.rejected, "line_text") == sorted(
        (text,) for text in texts[1:] if text not in valid
    )


@pytest.mark.parametrize("files", [4, 40])
def test_input_is_scanned_twice_regardless_of_file_count(spark, tmp_path, files):
    lines_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    text_expr = f"if(id < {files}, 'a,b', id || ',x') AS line_text"
    df = spark.range(0, 400, 1, 2).selectExpr(
        f"id % {files} || '.csv' AS file_name", "id AS line_id", text_expr
    )
    loaded = load_lines(
        df.mapInArrow(count_rows, df.schema), TableFolder(spark, tmp_path)
    )
    assert (
        len(loaded.tables) == files and loaded.tables["3"].count() == 400 // files - 1
    )
    assert lines_read.value == 2 * 400


def test_folder_without_csv_files_loads_nothing(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("id\n1\n")
    assert load_csv_files(spark, str(tmp_path)).isEmpty()


def make_versioned_df(spark, *data):
    return spark.createDataFrame(data, "id bigint, time int, value string").coalesce(1)


def test_upsert_keeps_latest_record_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", ["time"], max_pending=1, buckets=1)
    assert not table.exists()
    table.upsert(
        make_versioned_df(
            spark, (1, 5, "first"), (2, None, "undated"), (None, 1, "no key")
        ),
        0,
    )
    table.upsert(make_versioned_df(spark, (1, 3, "late"), (2, 1, "dated")), 1)
    table.upsert(make_versioned_df(spark, (3, 1, "new"), (2, None, "undated again")), 2)
    table.upsert(
        make_versioned_df(
            spark, (3, 1, "same time, written later"), (None, 2, "still no key")
        ),
        3,
    )
    assert rows(table.read(), "id", "value") == [
        (None, "still no key"),
        (1, "first"),
        (2, "dated"),
        (3, "same time, written later"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_upsert_ignores_replayed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(make_versioned_df(spark, (1, 1, "once")), 0)
    table.upsert(make_versioned_df(spark, (1, 1, "again")), 0)
    assert rows(table.read(), "value") == [("once",)]


def test_only_buckets_exceeding_max_pending_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", max_pending=1, buckets=4)
    table.upsert(spark.range(100).selectExpr("id", "0 AS time", "'old' AS value"))
    for event_time in (1, 2):
        table.upsert(make_versioned_df(spark, (7, event_time, "new")))
    [compacted_dir] = tmp_path.glob("*-whole/*=*")
    assert spark.read.parquet(str(compacted_dir)).count() < 50
    assert rows(table.read().groupBy("time").count()) == [(0, 99), (2, 1)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    original_df = spark.range(100).selectExpr("id", "'old' AS value")
    table.upsert(original_df)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(spark.range(100).selectExpr("id", MIDWAY_FAILURE_EXPR))
    assert_same_table(table.read(), original_df)
    table.upsert(table.read().selectExpr("id", "'new' AS value"))
    assert rows(table.read().groupBy("value").count()) == [("new", 100)]
