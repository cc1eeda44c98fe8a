"""Streams give the batch result however the log is split, stopped and replayed."""

from __future__ import annotations

from servicegrid.plans import board, metrics, state
from servicegrid.schemas import INCIDENT_LOG
from servicegrid.streaming import board as board_stream
from servicegrid.streaming.current_state import published_state
from tests.compare import _key
from tests.seed import AS_OF, Seed


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def land(spark, seed_rows, landing):
    spark.createDataFrame(seed_rows, INCIDENT_LOG).coalesce(1).write.mode("append").parquet(landing)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_state_and_kpis_equal_batch_after_restart(spark, tmp_path):
    seed = Seed(spark)
    # A newer version of INC-36 lands first; an older one lands later and must lose.
    seed.add_incident("INC-36", "ACC-12", "HARBOR", "P2", "IN_PROGRESS", "2026-06-05 08:00:00",
                      updated_at="2026-06-05 10:00:00")
    newer = seed.incidents[-1]
    seed.add_incident("INC-36", "ACC-12", "HARBOR", "P4", "CLOSED", "2026-06-05 08:00:00",
                      updated_at="2026-06-05 09:00:00")
    older = seed.incidents[-1]
    seed.add_incident("INC-44", "ACC-11", "HARBOR", "P1", "OPEN", "2026-06-05 11:00:00",
                      updated_at=None)
    base = seed.incidents[:7]
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    land(spark, base[:3], landing)
    land(spark, base[3:] + [newer], landing)
    logs = seed.logs()
    orders = state.current_orders(logs["order_log"], AS_OF)
    techs = state.current_technicians(logs["technician_log"], AS_OF)

    def start():
        return board_stream.stream_executive_summary(
            spark, landing, ckpt, out, AS_OF, orders, techs, max_files_per_trigger=1
        )

    run(start())
    land(spark, [older, seed.incidents[-1]], landing)
    land(spark, base[:3], landing)
    run(start())
    expected = state.current_incidents(logs["incident_log"], AS_OF)
    assert rows(published_state(spark, f"{out}/service_incident")) == rows(expected)
    kpis = board_stream.published(spark, out, "executive_summary").first()
    assert tuple(kpis) == tuple(metrics.executive_summary(expected, orders, techs).first())


def test_board_stream_equals_full_board(spark, tmp_path):
    seed = Seed(spark)
    seed.links.append(("INC-31", "T-5", "PROPOSED", seed.incidents[0][12], "agent"))
    seed.add_incident("INC-31", "ACC-21", "SUMMIT", "P1", "DISPATCHED", "2026-06-05 07:15:00")
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    land(spark, seed.incidents[:2], landing)
    land(spark, seed.incidents[2:], landing)
    logs = seed.logs()
    acc = state.current_accounts(logs["account_log"], AS_OF)
    techs = state.current_technicians(logs["technician_log"], AS_OF)
    links = logs["incident_assignments"]
    run(board_stream.stream_dispatch_board(spark, landing, ckpt, out, AS_OF, acc, techs, links,
                                           max_files_per_trigger=1))
    inc = state.current_incidents(logs["incident_log"], AS_OF)
    assert rows(board_stream.published(spark, out, "dispatch_board")) == rows(
        board.dispatch_board(inc, acc, techs, links))
    assert rows(board_stream.published(spark, out, "ops_replica")) == rows(state.ops_mirror(inc))


def test_late_versions_replays_and_compaction_keep_the_board_right(spark, tmp_path):
    seed = Seed(spark)
    seed.add_incident("INC-32", "ACC-11", "HARBOR", "P1", "CLOSED", "2026-06-03 12:00:00", updated_at="2026-06-05 11:00:00")
    newer = seed.incidents.pop()
    seed.add_incident("INC-33", "ACC-NONE", "HARBOR", "P3", "OPEN", "2026-06-05 06:00:00", updated_at="2026-06-05 11:00:00")
    without_account = seed.incidents.pop()
    landing, ckpt, out, small = (str(tmp_path / n) for n in ("landing", "ckpt", "out", "small"))
    logs = seed.logs()
    acc = state.current_accounts(logs["account_log"], AS_OF)
    techs = state.current_technicians(logs["technician_log"], AS_OF)
    links = logs["incident_assignments"]

    def expected():
        inc = state.current_incidents(spark.createDataFrame([*seed.incidents, newer, without_account], INCIDENT_LOG), AS_OF)
        return rows(board.dispatch_board(inc, acc, techs, links))

    def start(folder):
        run(board_stream.stream_dispatch_board(spark, landing, ckpt, folder, AS_OF, acc, techs, links, max_files_per_trigger=1))

    land(spark, [newer, seed.incidents[2]], landing)
    land(spark, seed.incidents, landing)  # brings an older INC-32, and INC-33 again
    land(spark, [without_account], landing)  # its board row goes
    start(out)
    assert rows(board_stream.published(spark, out, "dispatch_board")) == expected()
    board_stream.compact(spark, out, small)
    assert rows(board_stream.published(spark, small, "dispatch_board")) == expected()
    seed.add_incident("INC-36", "ACC-12", "HARBOR", "P4", "CLOSED", "2026-06-04 12:00:00", updated_at="2026-06-05 11:00:00")
    land(spark, [seed.incidents[-1], seed.incidents[0]], landing)
    start(small)
    assert rows(board_stream.published(spark, small, "dispatch_board")) == expected()


def test_board_batches_do_not_broadcast_whole_tables(spark, tmp_path, monkeypatch):
    seed = Seed(spark)
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    land(spark, seed.incidents, landing)
    logs, plans = seed.logs(), []
    acc = state.current_accounts(logs["account_log"], AS_OF)
    techs = state.current_technicians(logs["technician_log"], AS_OF)
    write = board_stream.write_batch

    def watched(batch, folder, batch_id):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        write(batch, folder, batch_id)

    monkeypatch.setattr(board_stream, "write_batch", watched)
    run(board_stream.stream_dispatch_board(spark, landing, ckpt, out, AS_OF, acc, techs, logs["incident_assignments"]))
    for key in ("customer_account_id", "_link_technician"):
        assert f"SortMergeJoin [{key}" in plans[-1] and f"BroadcastHashJoin [{key}" not in plans[-1]
