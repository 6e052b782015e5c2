"""Tests for stored tables and streaming jobs with late data, duplicate delivery and failures.

All records and file contents are synthetic.
"""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from flockmap.operators.embedding import EmbeddingModel
from flockmap.operators.imputation import ConstantImputer
from flockmap.operators.mixture import Mixture
from flockmap.operators.scaling import Scaler
from flockmap.plans.sample_store import SampleStore
from flockmap.plans.scoring import StudyModels
from flockmap.session import override_settings
from flockmap.sources.batch_tables import BatchTable, UpsertTable
from flockmap.sources.delimited import DelimitedFormat
from flockmap.streaming.ingest import FileIngest
from flockmap.streaming.labelling import SampleLabelling
from flockmap.streaming.monitors import ClusterMonitor, MissingValueMonitor
from flockmap.streaming.runner import read_parquet_stream
from tests.support.frames import create_vectors_df

ARRIVALS_SCHEMA = "arrival_id long, received_at timestamp, sample_id long, collected_at timestamp, x double"
MIXTURE = Mixture(
    "diag", np.array([0.5, 0.5]), np.array([[0.0], [100.0]]), np.ones((2, 1, 1))
)


def make_timestamp(day, hour=12):
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def write_landing_file(spark, landing_dir, rows, schema=ARRIVALS_SCHEMA):
    """Append one Parquet file to the landing directory and return a stream over the directory."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        landing_dir
    )
    return read_parquet_stream(spark, landing_dir, schema, files_per_batch=1)


@contextmanager
def inject_failure_after(monkeypatch, owner, method):
    """Fail the stream after a batch is written but before Spark commits it to the checkpoint."""
    original_method = getattr(owner, method)

    def write_then_fail(*args):
        original_method(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, method, write_then_fail)
        yield


def test_partially_written_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    (tmp_path / "batch_1/v1").mkdir(parents=True)
    (tmp_path / "batch_1/v1/part-0.parquet").write_bytes(b"cut off")
    assert table.read().count() == 2
    table.append(spark.range(3), 1)
    table.append(spark.range(50), 1)
    assert table.read().count() == 5


def test_upsert_keeps_latest_version_across_snapshots(spark, folder):
    table = UpsertTable(spark, folder, ["key"], ["version"], compact_every=2)
    latest_versions = {}
    rng = np.random.default_rng(0)
    for batch_id in range(5):
        rows = rng.integers(0, [12, 1000], (8, 2)).tolist()
        table.upsert(spark.createDataFrame(rows, ["key", "version"]), batch_id)
        table.upsert(
            spark.createDataFrame([(99, 0)], ["key", "version"]), max(batch_id - 1, 0)
        )
        latest_versions = dict(sorted([*latest_versions.items(), *map(tuple, rows)]))
        assert sorted(table.read().collect()) == list(latest_versions.items())


def test_latest_arrival_overwrites_entire_sample_record(spark, folder):
    store = SampleStore(spark, folder)
    initial_rows = [(1, make_timestamp(1), 1.0), (2, make_timestamp(1), 2.0)]
    samples_df = spark.createDataFrame(initial_rows, ["sample_id", "collected_at", "x"])
    store.create(samples_df)
    first_batch = [
        (11, make_timestamp(5), 1, None, None),
        (12, make_timestamp(5), 3, make_timestamp(2), 3.0),
        (13, make_timestamp(5), None, make_timestamp(2), 9.0),
    ]
    second_batch = [
        (10, make_timestamp(5), 1, make_timestamp(2), 7.0),
        (99, make_timestamp(4), 3, make_timestamp(2), 8.0),
    ]
    for batch_id, rows in enumerate([first_batch, second_batch, first_batch]):
        store.merge(spark.createDataFrame(rows, ARRIVALS_SCHEMA), batch_id)
    current_df = store.current.read().select("sample_id", "arrival_id", "x")
    assert sorted(current_df.collect()) == [(1, 11, None), (2, None, 2.0), (3, 12, 3.0)]
    assert {row.arrival_id for row in store.set_aside.read().collect()} == {13}
    with pytest.raises(FileExistsError):
        store.create(samples_df)


def test_ingest_deduplicates_rows_across_files_and_restarts(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FileIngest(spark, str(tmp_path / "job"), DelimitedFormat(["a", "b"]))
    (landing_dir / "bare.csv").write_text("a,b\n")
    (landing_dir / "one.csv").write_text("a,b\n1,NA\n2,x\n1,2,3\n")
    job.start(str(landing_dir), files_per_batch=1).awaitTermination()

    (landing_dir / "two.tsv").write_text("B\tA\nx\t2\n1\t\n\t1\n.\t.\n")
    with inject_failure_after(monkeypatch, BatchTable, "append"):
        job.start(str(landing_dir)).awaitTermination()
    (landing_dir / "again.csv").write_text("a,b\n2,x\n,1\n")
    job.start(str(landing_dir)).awaitTermination()

    rows = job.rows().collect()
    assert len(rows) == 4 and set(rows) == {
        ("1", None),
        ("2", "x"),
        (None, "1"),
        (None, None),
    }
    (rejected,) = job.rejected().collect()
    assert rejected.file.endswith("one.csv") and rejected.line == "1,2,3"


def test_ingest_compaction_bounds_digest_files_read(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i in range(7):
        (landing_dir / f"{i}.csv").write_text(f"a\n{i}\n{i // 2}\n")
    job = FileIngest(
        spark, str(tmp_path / "job"), DelimitedFormat(["a"]), compact_every=3
    )
    job.start(str(landing_dir), files_per_batch=1).awaitTermination()
    assert sorted(row.a for row in job.rows().collect()) == list("0123456")
    batch_dirs = {
        path.rsplit("/", 2)[0] for path in job.digests.known_keys().inputFiles()
    }
    relative_dirs = {path.split("digests/")[-1] for path in batch_dirs}
    assert relative_dirs == {"snapshots/batch_5", "after_5/batch_6"}


def test_labels_reflect_latest_arrival_after_crash_recovery(spark, folder, monkeypatch):
    training_df = create_vectors_df(spark, [[0.0], [1.0]], coordinates=[[0.0], [100.0]])
    scaler = Scaler({"x": 5.0}, {"x": 2.0})
    models = StudyModels(
        ConstantImputer({"x": 7.0}), scaler, EmbeddingModel(training_df), MIXTURE
    )
    job = SampleLabelling(spark, f"{folder}/job", models)
    landing_dir = f"{folder}/landing"

    first_batch = [
        (20, make_timestamp(5), 1, None, 5.0),
        (21, make_timestamp(5), 2, None, 5.0),
        (22, make_timestamp(5), None, None, 5.0),
    ]
    with inject_failure_after(monkeypatch, UpsertTable, "upsert"):
        job.start(
            write_landing_file(spark, landing_dir, first_batch)
        ).awaitTermination()
    write_landing_file(spark, landing_dir, first_batch[2:])
    late_and_updated_rows = [
        (30, make_timestamp(4), 1, None, 7.0),
        (31, make_timestamp(5), 2, None, math.nan),
    ]
    job.start(
        write_landing_file(spark, landing_dir, late_and_updated_rows)
    ).awaitTermination()

    labels_df = job.labels().select("sample_id", "arrival_id", "coordinates", "cluster")
    assert sorted(labels_df.collect()) == [(1, 20, [0.0], 0), (2, 31, [100.0], 1)]
    assert [row.arrival_id for row in job.set_aside().collect()] == [22]


def test_missing_value_monitor_deduplicates_arrivals_and_groups_by_utc_date(
    spark, folder, monkeypatch
):
    job = MissingValueMonitor(spark, f"{folder}/job", ["x"])
    landing_dir = f"{folder}/landing"
    missing_values = [None, math.nan, -math.inf]
    first_day_rows = [
        (
            n,
            make_timestamp(20),
            n,
            make_timestamp(1, hour=1),
            missing_values[n] if n < 3 else 0.0,
        )
        for n in range(10)
    ]
    with override_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        null_event_time_row = (50, make_timestamp(30), 1, None, None)
        job.start(
            write_landing_file(
                spark, landing_dir, [*first_day_rows[:5], null_event_time_row]
            )
        ).awaitTermination()
        with inject_failure_after(monkeypatch, UpsertTable, "upsert"):
            job.start(
                write_landing_file(spark, landing_dir, first_day_rows[2:8])
            ).awaitTermination()
        job.start(
            write_landing_file(spark, landing_dir, first_day_rows[::-1])
        ).awaitTermination()
    assert sorted(job.figures().collect()) == [
        (date(2025, 1, 1), "x", 10, 3, False),
        (date(2025, 1, 30), "x", 1, 1, True),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(folder, "job/progress/offsets/0").read_text()
    )


def test_cluster_counts_are_correct_after_crash_recovery(spark, folder, monkeypatch):
    job = ClusterMonitor(spark, f"{folder}/job", MIXTURE)
    landing_dir = f"{folder}/landing"
    schema = "vector array<double>, collected_at timestamp"
    with inject_failure_after(monkeypatch, UpsertTable, "upsert"):
        first_batch = [
            ([0.0], make_timestamp(1)),
            ([100.0], make_timestamp(9)),
            ([0.0], None),
        ]
        job.start(
            write_landing_file(spark, landing_dir, first_batch, schema)
        ).awaitTermination()
    job.start(
        write_landing_file(spark, landing_dir, [([-2000.0], make_timestamp(1))], schema)
    ).awaitTermination()

    peak_log_density = math.log(0.5 / math.sqrt(2 * math.pi))
    assert sorted(job.figures().collect()) == [
        (date(2025, 1, 1), 0, 2, pytest.approx(peak_log_density - 1e6)),
        (date(2025, 1, 9), 1, 1, pytest.approx(peak_log_density)),
    ]
