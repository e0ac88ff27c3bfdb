"""Stores: versioned folders, merges by key, named sources, CSV round trips."""

import os

import pytest
from pyspark.sql import functions as F

from tests import model
from versiontrail.session import scratch_path
from versiontrail.sources.batches import batch_written, read_batches, read_newest, write_batch
from versiontrail.sources.catalog import exists, table_exists
from versiontrail.sources.connector import ConnectorStore, store_exists
from versiontrail.sources.files import VersionedFolder, csv_export, csv_read

HIST = "id bigint, name string, sk_id bigint, effective_date string, expiration_date string, flag boolean"
ROWS = [
    (1, "a", 1, "t0", "9999-12-31 23:59:59", True),
    (2, None, 2, "t0", "t1", False),
    (3, "", 3, "t0", "9999-12-31 23:59:59", None),
]
COLS = ["id", "name", "sk_id", "effective_date", "expiration_date", "flag"]


def test_versioned_folder_publishes_and_keeps_flag_partition(spark):
    store = VersionedFolder(spark, scratch_path(spark, "test-store"))
    assert not store.exists()
    with pytest.raises(FileNotFoundError):
        store.read()
    df = spark.createDataFrame(ROWS, HIST)
    store.publish(df, label="1", expected_rows=3)
    assert model.bag(store.read().collect(), COLS) == model.bag([dict(zip(COLS, r)) for r in ROWS], COLS)
    assert store.read().columns == COLS


def test_unpublished_stage_is_invisible_until_recovered(spark):
    store = VersionedFolder(spark, scratch_path(spark, "test-store"))
    store.publish(spark.createDataFrame(ROWS[:1], HIST), label="1")
    store.stage(spark.createDataFrame(ROWS, HIST), label="2")
    assert store.read().count() == 1
    store.recover()
    assert store.read().count() == 3 and store.latest()["label"] == "2"
    store.recover()
    assert store.latest()["version"] == 2


def test_stale_stage_is_not_published_over_a_newer_version(spark):
    store = VersionedFolder(spark, scratch_path(spark, "test-store"))
    store.publish(spark.createDataFrame(ROWS[:1], HIST), label="1")
    store.stage(spark.createDataFrame(ROWS, HIST), label="1")
    store.recover()
    assert store.read().count() == 1


def test_count_mismatch_refuses_publish(spark):
    store = VersionedFolder(spark, scratch_path(spark, "test-store"))
    with pytest.raises(RuntimeError):
        store.publish(spark.createDataFrame(ROWS, HIST), label="1", expected_rows=99)
    assert not store.exists()


def test_newer_versions_of_rows_leave_existing_files_in_place(spark):
    root = scratch_path(spark, "test-merge")
    stored = spark.createDataFrame([(i, f"n{i}", i, "t0", "9999-12-31 23:59:59", True) for i in [*range(1, 40), 7]], HIST)
    read = lambda: read_newest(spark, root, stored.schema, "sk_id")
    write_batch(stored, root, 0)
    assert model.bag(read().collect(), COLS) == model.bag(stored.collect(), COLS)
    files = set(read().inputFiles())
    delta = spark.createDataFrame([(5, "n5", 5, "t0", "t1", False), (40, "new", 40, "t1", "9999-12-31 23:59:59", True)], HIST)
    write_batch(delta, root, 1)
    once = model.bag(read().collect(), COLS)
    write_batch(delta, root, 1)
    rows = read().collect()
    out = {r["sk_id"]: r for r in rows}
    assert model.bag(rows, COLS) == once and files < set(read().inputFiles())
    assert len(rows) == 41 and len(out) == 40 and out[5]["flag"] is False and out[40]["name"] == "new"
    write_batch(delta.where("sk_id = 5").withColumn("name", F.lit("again")), root, 2)
    assert read().where("sk_id = 5").first()["name"] == "again" and read().count() == 41


def test_batches_are_replaced_alone_and_read_by_number(spark):
    root, schema = scratch_path(spark, "test-batches"), spark.createDataFrame([], "a int, part string").schema
    assert read_batches(spark, root, schema).count() == 0 and not batch_written(spark, root, 3)
    rows = lambda *values: spark.createDataFrame([(v, p) for v, p in values], schema)
    write_batch(rows((1, "x"), (2, "y")), root, 3, ("part",))
    write_batch(rows((9, "x")), root, 4, ("part",))
    write_batch(rows((5, "y")), root, 3, ("part",))
    assert batch_written(spark, root, 3)
    assert sorted(map(tuple, read_batches(spark, root, schema).collect())) == [(5, "y", 3), (9, "x", 4)]
    assert [tuple(r) for r in read_batches(spark, root, schema, before=4).collect()] == [(5, "y", 3)]


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_a_process_killed_while_it_replaces_leaves_old_or_new_rows(spark, renames):
    class Killed(BaseException):
        pass

    class Stopping(ConnectorStore):
        left = renames

        def _rename(self, path, new_path):
            if self.left == 0:
                raise Killed
            super()._rename(path, new_path)
            self.left -= 1

    source = {"format": "parquet", "table": scratch_path(spark, "test-conn"), "table_option": "path"}
    old = spark.createDataFrame(ROWS, HIST)
    new = old.withColumn("name", F.lit("new"))
    ConnectorStore(spark, **source).overwrite(old)
    try:
        Stopping(spark, **source).overwrite(new)
        assert renames == 2
    except Killed:
        assert renames < 2
    store = ConnectorStore(spark, **source)
    assert store_exists(store)
    assert model.bag(store.read().collect(), COLS) == model.bag((new if renames else old).collect(), COLS)
    store.overwrite(old)
    assert model.bag(store.read().collect(), COLS) == model.bag(old.collect(), COLS)


def test_a_failed_write_leaves_the_old_rows(spark):
    store = ConnectorStore(spark, "parquet", scratch_path(spark, "test-conn"), table_option="path")
    old = spark.createDataFrame(ROWS, HIST)
    store.overwrite(old)
    with pytest.raises(Exception, match="stopped halfway"):
        store.overwrite(old.withColumn("name", F.when(F.col("id") == 3, F.raise_error(F.lit("stopped halfway"))).otherwise("new")))
    assert model.bag(store.read().collect(), COLS) == model.bag(old.collect(), COLS)


def test_catalog_tables_are_replaced_in_one_step(spark):
    class Frame:
        """Notes the calls of a writer."""

        def __init__(self):
            self.calls = []

        def __getattr__(self, name):
            return lambda *args, **options: self.calls.append((name, args, options)) or self

    frame = Frame()
    ConnectorStore(spark, "iceberg", "lake.hr.staff_dim", catalog=True, write_options={"a": "b"}).overwrite(frame)
    assert frame.calls == [("writeTo", ("lake.hr.staff_dim",), {}), ("using", ("iceberg",), {}), ("options", (), {"a": "b"}), ("createOrReplace", (), {})]


def test_connector_overwrite_from_its_own_table(spark):
    # Made-up project and bucket names; the Parquet source ignores them.
    store = ConnectorStore(spark, "parquet", scratch_path(spark, "test-conn"), table_option="path",
                           write_options={"parentProject": "p", "temporaryGcsBucket": "b"})
    with pytest.raises(Exception):
        store.read().collect()
    assert not store_exists(store)
    store.overwrite(spark.createDataFrame(ROWS, HIST))
    assert store_exists(store)
    derived = store.read().withColumn("name", F.coalesce("name", F.lit("filled")))
    store.overwrite(derived)
    assert sorted(r["name"] for r in store.read().collect()) == ["", "a", "filled"]
    # A made-up password, only to check that it is masked.
    shown = ConnectorStore(spark, "jdbc", "t", table_option="dbtable", options={"password": "secret-for-test"}).describe()
    assert "secret-for-test" not in str(shown)


def test_csv_round_trip_and_existing_folder(spark):
    # Made-up values that CSV handling tends to break.
    rows = [(1, 'q"uote, comma', 2, "line\nbreak", "", True), (2**62, None, 3, " sp ", "ü名", None)]
    df = spark.createDataFrame(rows, HIST)
    path = scratch_path(spark, "test-csv")
    csv_export(df, path)
    csv_export(df.withColumn("name", F.lit("older")), path, replace=True)
    csv_export(df, path, replace=True)
    with pytest.raises(Exception):
        csv_export(df, path)
    back = csv_read(spark, path, df.schema).collect()
    assert model.bag(back, COLS) == model.bag([dict(zip(COLS, r)) for r in rows], COLS)


def test_table_listing_matches_exactly(spark):
    listing = spark.createDataFrame(
        [
            ("db", "public", "staff_dim", "VIEW"),
            ("db", "archive", "staff_dim", "BASE TABLE"),
            ("db", "public", "Staff_Dim", "BASE TABLE"),
            ("db", "public", "staff_dim ", "BASE TABLE"),
        ],
        "table_catalog string, table_schema string, table_name string, table_type string",
    )
    assert not exists(listing, "public", "staff_dim")
    assert exists(listing, "public", "Staff_Dim")
    assert table_exists(listing, "public", "nope").first()["exists"] is False


def test_two_writers_cannot_commit_the_same_version(spark):
    from versiontrail.sources.files import ConcurrentPublish

    store = VersionedFolder(spark, scratch_path(spark, "test-store"))
    store.publish(spark.createDataFrame(ROWS[:1], HIST), label="1")
    a = store.stage(spark.createDataFrame(ROWS[:2], HIST), label="2")
    b = store.stage(spark.createDataFrame(ROWS, HIST), label="2")
    store.publish_staged(a, version=2)
    with pytest.raises(ConcurrentPublish):
        store.publish_staged(b, version=2)
    assert store.read().count() == 2


def test_csv_snapshot_files_with_and_without_header(spark):
    from versiontrail.sources.files import read_csv_snapshot

    # Made-up snapshot files: one headed, one without a header line.
    root = scratch_path(spark, "test-csv-in")
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(f"{local}/headed")
    os.makedirs(f"{local}/bare")
    with open(f"{local}/headed/a.csv", "w") as f:
        f.write('id,name,company,role\n0007,Ann,"Orrin, Vale",Clerk\n8,Bo,,""\n')
    with open(f"{local}/bare/b.csv", "w") as f:
        f.write("3,Cy,X,Y\n6,Di,X,Z\n")
    cols = ["id", "name", "company", "role"]
    headed = read_csv_snapshot(spark, f"{root}/headed", cols).collect()
    assert [tuple(r) for r in headed] == [("0007", "Ann", "Orrin, Vale", "Clerk"), ("8", "Bo", None, "")]
    bare = read_csv_snapshot(spark, f"{root}/bare", cols, header=False).collect()
    assert sorted(r["id"] for r in bare) == ["3", "6"]


def test_store_load_starts_with_a_first_load(spark):
    from versiontrail.plans.publish import load_into_store
    from versiontrail.spec import DimensionSpec

    spec = DimensionSpec(keys=("id",), tracked=("company",))
    store = ConnectorStore(spark, "parquet", scratch_path(spark, "test-conn-first"), table_option="path")
    snap = spark.createDataFrame([(2, "b", "x"), (1, "a", "y")], "id int, name string, company string")
    out = load_into_store(store, snap, spec, "2024-01-01 00:00:00", store_exists(store)).collect()
    assert sorted((r["id"], r["sk_id"]) for r in out) == [(1, 1), (2, 2)]
    snap2 = spark.createDataFrame([(1, "a", "z")], "id int, name string, company string")
    out = load_into_store(store, snap2, spec, "2024-02-01 00:00:00", store_exists(store)).collect()
    assert sorted((r["id"], r["sk_id"], r["flag"]) for r in out) == [(1, 1, False), (1, 3, True), (2, 2, False)]
