"""Refreshes that read only new landings, on the seed and on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicegrid.jobs import incremental, reports, state
from servicegrid.operators.digests import changed_keys, key_digests
from servicegrid.schemas import INCIDENT_LOG, ORDER_LOG
from servicegrid.sources.landing import MissingColumnsError, append_landing, read_landed, read_landing, read_table
from tests.compare import _key
from tests.seed import AS_OF, Seed, ts
from tests.test_plans import plan


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def land(spark, root, seed, names=("incident_log", "account_log", "order_log", "technician_log")):
    logs = seed.logs()
    for name in names:
        append_landing(logs[name], f"{root}/{name}.parquet", logs[name].schema)


def test_refreshes_in_steps_equal_one_from_the_whole_logs(spark, tmp_path):
    seed, root = Seed(spark), str(tmp_path / "in")
    land(spark, root, seed)
    incremental.refresh_landed(spark, root, out=str(tmp_path / "a"), as_of=AS_OF)

    later = Seed(spark)
    later.seq, later.incidents, later.accounts, later.orders, later.technicians = 100, [], [], [], []
    later.add_incident("INC-31", "ACC-21", "summit", "p1", "resolved", "2026-06-05 02:00:00", title="School trunk 30% loss", service_type="enterprise")
    later.add_incident("INC-32", "ACC-12", "HARBOR", "P2", "CLOSED", None, updated_at="2026-06-01 00:00:00")  # late and outdated
    later.add_incident("INC-99", "ACC-12", "HARBOR", "P2", None, None, updated_at=None)
    later.add_order("ORD-74", "ACC-22", "fiber", "pending", "SUMMIT", None, updated_at="2026-06-05 10:00:00")  # only its case differs
    later.incidents = [(*r[:-2], ts("2026-06-06 01:00:00"), r[-1]) for r in later.incidents]
    land(spark, root, later, ("incident_log", "order_log"))
    changes = incremental.refresh_landed(spark, root, str(tmp_path / "a"), str(tmp_path / "b"), as_of=AS_OF)
    found = {r.entity_id: (r.table_name, r.change, r.changed_columns) for r in changes.collect()}
    assert found == {
        "INC-31": ("service_incident", "update", ["status", "updated_at"]),
        "INC-99": ("service_incident", "insert", None),
    }
    again = incremental.refresh_landed(spark, root, str(tmp_path / "b"), str(tmp_path / "c"), as_of=AS_OF)
    assert again.isEmpty()

    state.refresh_entities(spark, root, AS_OF, out=str(tmp_path / "full"))
    for name in [*incremental.ENTITY_TABLES, "service_incident_ops"]:
        full = rows(spark.read.parquet(f"{tmp_path}/full/{name}"))
        assert rows(spark.read.parquet(f"{tmp_path}/b/{name}")) == full == rows(spark.read.parquet(f"{tmp_path}/c/{name}")), name


def test_new_landings_are_read_without_older_days(spark, tmp_path):
    seed, root = Seed(spark), str(tmp_path)
    append_landing(seed.logs()["incident_log"], f"{root}/incident_log.parquet", INCIDENT_LOG)
    since = dt.datetime(2026, 6, 6, tzinfo=dt.timezone.utc)
    recent = read_landed(spark, root, "incident_log", since)
    assert recent.isEmpty() and "landed_on" not in recent.columns
    assert "PartitionFilters: [isnotnull(landed_on" in plan(recent)
    assert rows(read_table(spark, root, "incident_log")) == rows(seed.logs()["incident_log"])
    # A folder without days stays as it is.
    seed.logs()["order_log"].write.parquet(f"{root}/order_log.parquet")
    append_landing(seed.logs()["order_log"], f"{root}/order_log.parquet", ORDER_LOG)
    assert read_landed(spark, root, "order_log", since - dt.timedelta(days=1)).count() == 2 * len(seed.orders)


def test_a_column_missing_from_one_file_of_many_is_an_error(spark, tmp_path):
    log = Seed(spark).logs()["incident_log"]
    path = f"{tmp_path}/incident_log.parquet"
    log.repartition(5).write.parquet(path)
    assert read_landing(spark, str(tmp_path), "incident_log").count() == log.count()
    log.limit(1).drop("status").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(MissingColumnsError, match="1 of .*'status'"):
        read_landing(spark, str(tmp_path), "incident_log")


def test_digests_find_changed_keys(spark):
    schema = "k string, a string, b string"
    before = spark.createDataFrame([("same", "1", None), ("same", "2", "x"), ("moved", None, "1"), ("twice", "1", "1"), ("gone", "1", "1"), (None, "1", "1")], schema)
    after = spark.createDataFrame([("same", "2", "x"), ("same", "1", None), ("moved", "1", None), ("twice", "1", "1"), ("twice", "1", "1"), ("new", "1", "1"), (None, "1", "2")], schema)
    found = changed_keys(key_digests(before, "k"), key_digests(after, "k"), "k")
    assert {r.k for r in found.collect()} == {"moved", "twice", "gone", "new", None}


def test_stored_board_follows_the_state_without_a_list_of_changes(spark, tmp_path):
    seed, root = Seed(spark), str(tmp_path / "in")
    seed.write(root)
    state.bootstrap_service_state(spark, root, AS_OF, out=str(tmp_path / "a"))
    seed.accounts.append(("ACC-11", "Harbour Bakery & Sons", "HARBOR", "BUSINESS", ts("2026-06-05 09:00:00"), ts("2026-06-05 09:00:00"), 500))
    seed.technicians.append(("T-5", "Mira Lund", "SUMMIT", "OFF_DUTY", "L1", ts("2026-06-05 09:30:00"), ts("2026-06-05 09:00:00"), 501))
    seed.links.append(("INC-32", "T-1", "PROPOSED", ts("2026-06-05 09:00:00"), None))
    seed.write(str(tmp_path / "in2"))
    state.bootstrap_service_state(spark, str(tmp_path / "in2"), AS_OF, out=str(tmp_path / "b"))
    updated = incremental.refresh_stored_board(spark, root, str(tmp_path / "a"), str(tmp_path / "b"), str(tmp_path / "c"))
    assert rows(updated) == rows(reports.dispatch_board(spark, str(tmp_path / "in2"), AS_OF))
    assert updated.where(F.col("account_name").endswith("Sons")).count() == 2
