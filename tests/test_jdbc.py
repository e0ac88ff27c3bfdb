"""What the JDBC store asks of a database.  No database is connected; addresses and names are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from versiontrail.sources.jdbc import JdbcStore, range_predicates


class Recording(JdbcStore):
    """Keeps what would be sent, and answers queries from a list."""

    def _load(self, options):
        self.sent.append(("load", options))
        return self.answers.pop(0)

    def _write(self, df, table, num_partitions):
        self.sent.append(("write", table, sorted(r[0] for r in df.collect())))

    def run_in_transaction(self, statements):
        self.sent.append(("transaction", statements))


@pytest.fixture
def store(spark):
    store = Recording(spark, "jdbc:example://db", "public.staff_dim", driver="org.example.Driver", properties={"user": "u"}, batchsize=500)
    store.sent, store.answers = [], []
    return store


def test_options_of_ranges_queries_and_writes(store):
    options = store.read_options(partition_column="sk_id", lower=1, upper=1000, num_partitions=8)
    assert options["partitionColumn"] == "sk_id" and options["numPartitions"] == "8"
    assert options["dbtable"] == "public.staff_dim" and options["driver"] == "org.example.Driver" and options["user"] == "u"
    with pytest.raises(ValueError):
        store.read_options(partition_column="sk_id")
    query = store.query_options("SELECT id FROM public.staff_dim WHERE flag")
    assert query["query"].startswith("SELECT id") and "dbtable" not in query
    written = store.write_options(store.staging_table, 16)
    assert written["dbtable"] == "public.staff_dim_staging" and written["batchsize"] == "500" and written["numPartitions"] == "16"


@pytest.mark.parametrize(
    ("kind", "values", "cuts"),
    [
        ("bigint", [None, -5, 0, 1, 1, 1, 7, 8, 10**15], [1, 7, 1, 8]),
        ("string", [None, "", "O'Neil", "Ångström", "a", "b", "zz"], ["b", "O'Neil", None]),
        ("date", [None, dt.date(1999, 12, 31), dt.date(2024, 2, 29), dt.date(2030, 1, 1)], [dt.date(2024, 2, 29)]),
        ("timestamp_ntz", [None, dt.datetime(2024, 1, 1, 0, 0, 1), dt.datetime(2025, 1, 1)], [dt.datetime(2024, 1, 1, 0, 0, 1)]),
        ("bigint", [None, 1, 2], []),
    ],
)
def test_every_row_meets_one_predicate(spark, kind, values, cuts):
    predicates = range_predicates("c", cuts)
    rows = spark.createDataFrame([(v,) for v in values], f"c {kind}")
    met = rows.select("c", sum(F.expr(f"coalesce(({p}), false)").cast("int") for p in predicates).alias("n")).collect()
    assert [r["n"] for r in met] == [1] * len(values)
    assert len(predicates) == len({c for c in cuts if c is not None}) + 1


def test_cut_points_balance_skewed_text(spark, store):
    names = ["Halvern"] * 60 + [f"co{i:02d}" for i in range(40)]
    spark.createDataFrame([(n,) for n in names], "company string").createOrReplaceTempView("staff_dim_cuts")
    store.table = "staff_dim_cuts"
    cuts = [r["cut"] for r in spark.sql(store.cut_query("company", 5)).collect() if r["tile"] > 1]
    sizes = [spark.table("staff_dim_cuts").where(p).count() for p in range_predicates("company", cuts)]
    assert sum(sizes) == 100 and max(sizes) == 60 and sorted(sizes)[-2] <= 20


def test_a_range_cannot_start_at_other_values():
    with pytest.raises(TypeError):
        range_predicates("c", [True])


def test_target_is_swapped_only_after_all_rows_arrived(spark, store):
    rows = spark.createDataFrame([(2,), (1,)], "id bigint")
    store.answers = [spark.createDataFrame([(2,)], "n bigint")]
    assert store.overwrite(rows, exists=True) == 2
    assert [s[0] for s in store.sent] == ["write", "load", "transaction"]
    assert store.sent[0] == ("write", "public.staff_dim_staging", [1, 2])
    assert store.sent[2][1] == [
        "ALTER TABLE public.staff_dim RENAME TO staff_dim_previous",
        "ALTER TABLE public.staff_dim_staging RENAME TO staff_dim",
        "DROP TABLE public.staff_dim_previous",
    ]
    assert store.swap_statements(replace=False) == ["ALTER TABLE public.staff_dim_staging RENAME TO staff_dim"]


def test_a_failed_write_never_reaches_the_target(spark, store, monkeypatch):
    def fail(*_):
        raise OSError("connection lost")

    monkeypatch.setattr(store, "_write", fail)
    with pytest.raises(OSError):
        store.overwrite(spark.createDataFrame([(1,)], "id bigint"), exists=True)
    assert store.sent == []
