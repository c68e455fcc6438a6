from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tallyhouse.sources import schemas, scratch
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KEEP_VERSIONS, KeyedTable
from tallyhouse.sources.schemas import SchemaError, conform_to_schema, schema_of
from tallyhouse.sources.stores import CsvStore, ParquetStore
from tests.support import get_executed_plan, rows_of

ID_VALUE_SCHEMA = schema_of(id=schemas.LONG, value=schemas.STRING)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), ID_VALUE_SCHEMA).coalesce(1)


@pytest.mark.parametrize("renames, survivor", [(1, "old"), (2, "new")])
def test_interrupted_overwrite_leaves_complete_table(
    spark, tmp_path, renames, survivor
):
    store = ParquetStore(spark, tmp_path)
    original_move = Folder.move
    store.write("pairs", pairs(spark, (1, "old")))
    allowed_renames = iter(range(renames))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move", lambda *args: (next(allowed_renames), original_move(*args))
        )
        store.write("pairs", pairs(spark, (1, "new")))
    assert rows_of(store.read("pairs", ID_VALUE_SCHEMA)) == [(1, survivor)]
    assert rows_of(store.publish("pairs", pairs(spark, (1, "next")))) == [(1, "next")]


def test_csv_writes_header_doubled_quotes_and_empty_nulls(spark, tmp_path):
    CsvStore(spark, tmp_path).write("pairs", pairs(spark, (1, 'a "b", c\\'), (2, None)))
    (part_file,) = (tmp_path / "pairs.csv").glob("*.csv")
    assert part_file.read_text() == 'id,value\n1,"a ""b"", c\\"\n2,\n'


def test_csv_read_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("value,id\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvStore(spark, tmp_path).read("pairs", ID_VALUE_SCHEMA).collect()


def test_conform_to_schema_casts_compatible_types(spark):
    source_df = spark.sql(
        "SELECT 'x' AS extra, timestamp_ntz'2024-02-29 23:00' AS DAY, 2.5D p, 7 id"
    )
    target_schema = schema_of(id=schemas.LONG, day=schemas.DATE, p=schemas.PRICE)
    assert rows_of(conform_to_schema(source_df, target_schema, "t")) == [
        (7, date(2024, 2, 29), Decimal("2.50"))
    ]


@pytest.mark.parametrize(
    "columns, problem",
    [
        ("1 AS id", "value is missing"),
        ("1 AS id, 501 AS value", "value is int"),
        ("1.5 AS id, 'a' AS value", "id is decimal"),
    ],
)
def test_conform_to_schema_rejects_missing_or_incompatible_columns(
    spark, columns, problem
):
    with pytest.raises(SchemaError, match=problem):
        conform_to_schema(spark.sql(f"SELECT {columns}"), ID_VALUE_SCHEMA, "pairs")


@pytest.mark.parametrize("price", ["1.2345D", "1.235BD", "double('NaN')", "1e10D"])
def test_conform_to_schema_fails_on_lossy_numeric_cast(spark, price):
    source_df = spark.sql(f"SELECT {price} AS price")
    with pytest.raises(Exception, match="price is decimal.12,2. and can't hold"):
        conform_to_schema(
            source_df, schema_of(price=schemas.PRICE), "products"
        ).collect()


def test_only_paths_created_by_current_run_can_be_deleted(spark, tmp_path):
    staged_df = scratch.materialise(spark.range(3), "numbers")
    staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
    scratch.release(staged_df)
    assert not staging_dir.exists()
    (tmp_path / "theirs").mkdir()
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).discard("theirs")


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialise(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = scratch.checkpoint_dir(spark).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


@pytest.mark.parametrize("compact_every", [2, 100])
def test_keyed_table_applies_inserts_updates_and_deletes(
    spark, tmp_path, compact_every
):
    keyed_table = KeyedTable(spark, tmp_path, ID_VALUE_SCHEMA, ["id"], compact_every)
    assert rows_of(keyed_table.read()) == []
    batches = [
        {1: "a", 2: "b", 3: "gone"},
        {2: "gone", 4: None},
        {1: "c", 9: "gone"},
        {2: "back", 1: "gone"},
    ]
    expected, snapshots = {}, []
    for batch in batches:
        keyed_table.upsert(
            pairs(spark, *batch.items()), delete_when=col("value") == "gone"
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value != "gone"
        }
        snapshots.append((keyed_table.read(), sorted(expected.items())))
    for snapshot_df, expected_rows in snapshots:
        assert rows_of(snapshot_df) == expected_rows
    assert len(keyed_table.superseded()) == (3 if compact_every == 2 else 0)
    assert all(Path(folder).exists() for folder in keyed_table.superseded())


def test_keyed_table_reads_and_compacts_by_key_range(ranged, tmp_path):
    keyed_table = KeyedTable(ranged, tmp_path, ID_VALUE_SCHEMA, ["id"], compact_every=2)
    rows = {key: "old" for key in [-(2**63), *range(-200, 800), 2**63 - 1]}
    keyed_table.replace(pairs(ranged, *rows.items()))
    initial_files = set(keyed_table.read().inputFiles())
    for value in ("newer", "newest"):
        keyed_table.upsert(pairs(ranged, (-1, value)))
    assert (
        len(initial_files) == 12
        and len(initial_files ^ set(keyed_table.read().inputFiles())) == 2
    )
    assert rows_of(keyed_table.read()) == sorted((rows | {-1: "newest"}).items())
    assert (
        keyed_table.read(near=pairs(ranged, (-1, ""), (2**63 - 1, ""))).count() == 101
    )
    assert rows_of(keyed_table.between(-1, 0)) == [(-1, "newest"), (0, "old")]


def test_insert_only_table_is_read_without_shuffle(shuffling, tmp_path):
    keyed_table = KeyedTable(
        shuffling, tmp_path, ID_VALUE_SCHEMA, ["id"], compact_every=2, insert_only=True
    )
    for key in range(4):
        keyed_table.upsert(pairs(shuffling, (key, "a")))
    assert "Exchange" not in get_executed_plan(keyed_table.read())
    assert rows_of(keyed_table.read()) == [(key, "a") for key in range(4)]
    keyed_table.undo(3)
    assert rows_of(keyed_table.read()) == [(key, "a") for key in range(3)]


def test_key_ranges_are_derived_from_rows_when_keys_from_is_empty(ranged, tmp_path):
    keyed_table = KeyedTable(ranged, tmp_path, ID_VALUE_SCHEMA, ["id"])
    keyed_table.replace(
        pairs(ranged, *((key, "old") for key in range(300))),
        keys_from=keyed_table.empty(),
    )
    keyed_table.upsert(pairs(ranged, (250, "new")))
    assert rows_of(keyed_table.between(250, 251)) == [(250, "new"), (251, "old")]


def test_writer_deletes_own_old_versions_and_lists_others_as_superseded(
    ranged, tmp_path
):
    ranged.conf.set(KEEP_VERSIONS, 1)
    KeyedTable(ranged, tmp_path, ID_VALUE_SCHEMA, ["id"]).replace(
        pairs(ranged, (1, "first"))
    )
    keyed_table = KeyedTable(ranged, tmp_path, ID_VALUE_SCHEMA, ["id"], compact_every=1)
    for value in "abcd":
        keyed_table.upsert(pairs(ranged, (1, value)))
    assert {int(path.name[:12]) for path in tmp_path.glob("0*")} == {0, 3, 4}
    assert Path(keyed_table.superseded()[0]).name.startswith("0" * 12)
    keyed_table.undo(4)
    assert rows_of(keyed_table.read()) == [(1, "c")]


def test_keyed_table_ignores_failed_write_and_rejects_stale_version(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ID_VALUE_SCHEMA, ["id"])
    keyed_table.upsert(pairs(spark, (1, "a")), version=0)
    with pytest.raises(Exception, match="broken"):
        keyed_table.upsert(
            pairs(spark, (1, "b")).withColumn("value", raise_error("broken")), version=1
        )
    assert not keyed_table.has_version(1) and rows_of(keyed_table.read()) == [(1, "a")]
    keyed_table.upsert(pairs(spark, (1, "b")), version=1)
    assert rows_of(keyed_table.read()) == [(1, "b")]
    with pytest.raises(ValueError, match="already past"):
        keyed_table.upsert(pairs(spark, (1, "c")), version=1)
