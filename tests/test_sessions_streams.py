"""Chat sessions across day buckets, streams equal to their batch twins, replay safety."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from gridspark.operators import chat as C
from gridspark.plans import chat, operations, records, streams

UTC = dt.timezone.utc


def brute_sessions(rows, gap=3600):
    out = {}
    by_user = {}
    for u, t, role in rows:
        by_user.setdefault(u, []).append((t, role))
    for u, msgs in by_user.items():
        msgs.sort()
        start = None
        for t, role in msgs:
            if start is None or (t - last).total_seconds() > gap:
                start = t
                out[(u, start)] = [start, t, 0, 0]
            last = t
            rec = out[(u, start)]
            rec[1] = t
            rec[2] += 1
            rec[3] += role == "user"
    return {(k[0], k[1]): tuple(v[1:]) for k, v in out.items()}


def test_sessions_cross_midnight_and_long_days(spark):
    base = dt.datetime(2024, 1, 1, 22, 0, tzinfo=UTC)
    mins = [0, 50, 110, 125, 170, 229, 290, 351, 600, 655, 1500, 1560, 1620, 3000, 3061]
    rows = [(1, base + dt.timedelta(minutes=m), "user" if i % 2 else "assistant") for i, m in enumerate(mins)]
    rows += [(2, base + dt.timedelta(minutes=m), "user") for m in (0, 61, 122, 2000)]
    rows += [(3, base + dt.timedelta(minutes=30), "user")]
    df = spark.createDataFrame(rows, "user_id long, created_at timestamp, role string")
    got = {(r.user_id, r.session_start): (r.session_end, r.messages, r.questions)
           for r in C.sessions(df).collect()}
    want = {(u, s.astimezone(UTC).replace(tzinfo=None)): (e.astimezone(UTC).replace(tzinfo=None), n, q)
            for (u, s), (e, n, q) in brute_sessions(rows).items()}
    got = {(u, s.replace(tzinfo=None)): (e.replace(tzinfo=None), n, q) for (u, s), (e, n, q) in got.items()}
    assert got == want


def _land_in_parts(src_dir, name, out_dir, parts, order):
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"{name}-{i:03d}.parquet"))


@pytest.fixture()
def landing(sf001):
    out = tempfile.mkdtemp(prefix="landing-")
    _land_in_parts(sf001, "metricas_sistema", out, 4, [("received_at", "ascending")])
    _land_in_parts(sf001, "logs_erro", out, 3, [("created_at", "ascending")])
    _land_in_parts(sf001, "chat_mensagens", out, 3, [("created_at", "ascending")])
    _land_in_parts(sf001, "registros_fonte", out, 3, [("fetched_at", "ascending")])
    return out


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_streams_equal_batch_over_several_files(spark, sf001, landing):
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    ev = operations.evaluated(spark, sf001)
    from gridspark.operators import monitoring as M
    timely = ev.filter(~M.is_late())
    cols = ["metric_id", "metric_name", "source", "recorded_at", "previous_status", "status", "change"]
    assert _rows(streams.stream_status_changes(spark, landing), cols) == _rows(M.status_changes(timely), cols)
    cols = ["minute", "errors", "readings"]
    assert _rows(streams.stream_minute_metrics(spark, landing), cols) == _rows(M.minute_metrics(timely), cols)
    cols = ["run", "checks", "errors", "warnings", "criticals", "score", "status", "band"]
    assert _rows(streams.stream_health_runs(spark, landing), cols) == _rows(M.health(timely), cols)
    cols = ["window_start", "errors", "critical", "last_hour"]
    assert (_rows(streams.stream_error_rate_sliding(spark, landing), cols)
            == _rows(operations.error_rate_sliding(spark, sf001), cols))
    cols = ["user_id", "session_start", "session_end", "messages", "questions"]
    assert _rows(streams.stream_chat_sessions(spark, landing), cols) == _rows(chat.chat_sessions(spark, sf001), cols)
    cols = ["dataset_id", "period_start", "region", "metric_name", "value", "record_id"]
    assert (_rows(streams.stream_ingest_source_records(spark, landing), cols)
            == _rows(records.stored_records_view(spark, sf001), cols))


def test_stream_restart_adds_nothing(spark, sf001, landing):
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    first = streams.stream_status_changes(spark, landing).count()
    again = streams.stream_status_changes(spark, landing).count()
    assert first == again > 0


def test_ingest_rerun_changes_nothing(spark, sf0001):
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    cols = ["dataset_id", "period_start", "region", "metric_name", "record_id"]
    once = _rows(records.ingest_source_records(spark, sf0001), cols)
    twice = _rows(records.ingest_source_records(spark, sf0001), cols)
    assert once == twice and len(once) == len(set((r[0], r[1], r[2], r[3]) for r in once))


def test_merge_load_corrections_replay_is_idempotent(spark, sf0001):
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    cols = ["cod_areacarga", "din_instante", "val_cargaenergiamwmed", "versions"]
    once = _rows(streams.merge_load_corrections(spark, sf0001), cols)
    twice = _rows(streams.merge_load_corrections(spark, sf0001), cols)
    assert once == twice


def test_streams_resume_after_a_stop(spark, sf001):
    """Half the files land, the stream stops; the rest land and it resumes from its checkpoint."""
    load_cols = ["cod_areacarga", "din_instante", "val_cargaenergiamwmed", "versions"]
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    batch_state = _rows(streams.merge_load_corrections(spark, sf001), load_cols)
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    staged = tempfile.mkdtemp(prefix="staged-")
    _land_in_parts(sf001, "metricas_sistema", staged, 4, [("received_at", "ascending")])
    _land_in_parts(sf001, "registros_fonte", staged, 4, [("fetched_at", "ascending")])
    _land_in_parts(sf001, "carga_horaria", staged, 4, [("dat_ingestao", "ascending")])
    landing = tempfile.mkdtemp(prefix="landing-")
    files = sorted(os.listdir(staged))

    def land(part_numbers):
        for f in files:
            if int(f.rsplit("-", 1)[1].split(".")[0]) in part_numbers:
                os.link(os.path.join(staged, f), os.path.join(landing, f))

    land({0, 1})
    streams.stream_status_changes(spark, landing).count()
    streams.stream_ingest_source_records(spark, landing).count()
    streams.stream_load_current_state(spark, landing).count()
    land({2, 3})
    from gridspark.operators import monitoring as M
    timely = operations.evaluated(spark, sf001).filter(~M.is_late())
    cols = ["metric_id", "previous_status", "status", "change"]
    assert _rows(streams.stream_status_changes(spark, landing), cols) == _rows(M.status_changes(timely), cols)
    cols = ["dataset_id", "period_start", "region", "metric_name", "record_id"]
    assert (_rows(streams.stream_ingest_source_records(spark, landing), cols)
            == _rows(records.stored_records_view(spark, sf001), cols))
    assert _rows(streams.stream_load_current_state(spark, landing), load_cols) == batch_state


def test_change_log_compaction_keeps_the_view(spark):
    from gridspark.streaming.sinks import ChangeLog
    log = ChangeLog(spark, tempfile.mkdtemp(prefix="log-") + "/t")
    schema = "k string, v double"
    log.append(spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), 0)
    log.append(spark.createDataFrame([("a", 5.0)], schema), 1)
    log.append(spark.createDataFrame([("a", 5.0)], schema), 1)  # replayed batch
    before = sorted(tuple(r) for r in log.latest(["k"]).collect())
    sums = sorted(tuple(r) for r in log.summed(["k"], "v").collect())
    assert before == [("a", 5.0), ("b", 2.0)] and sums == [("a", 6.0), ("b", 2.0)]
    assert log.compact(["k"]) == 1
    log.append(spark.createDataFrame([("b", 7.0), ("c", 1.0)], schema), 2)
    after = sorted(tuple(r) for r in log.latest(["k"]).collect())
    assert after == [("a", 5.0), ("b", 7.0), ("c", 1.0)]
