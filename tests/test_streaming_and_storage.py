import os

from tests.conftest import d
from tests.test_weather import DASHED, STATION
from transitlens.plans import storage
from transitlens.streaming import weather_stream


def _land(folder, name, text, stamp):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))
    os.utime(path, (stamp, stamp))


def test_stream_resumes_without_losing_or_repeating_files(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "hourly", "checkpoint"))
    os.makedirs(landing)
    _land(landing, "a.csv", STATION, 1_700_000_000)
    first = weather_stream.run_weather_stream(spark, landing, table, ckpt, d("2025-06-01"), d("2026-05-31"), 1)
    assert first.count() == 4
    _land(landing, "b.csv", DASHED, 1_600_000_000)  # stamped years before the first
    again = weather_stream.run_weather_stream(spark, landing, table, ckpt, d("2025-06-01"), d("2026-05-31"), 1)
    assert again.count() == 6
    rerun = weather_stream.run_weather_stream(spark, landing, table, ckpt, d("2025-06-01"), d("2026-05-31"), 1)
    assert rerun.count() == 6


def test_published_tables_switch_versions_whole(spark, tmp_path):
    table = str(tmp_path / "t")
    storage.publish(spark.range(3), table)
    storage.publish(spark.range(5), table)
    assert storage.read_published(spark, table).count() == 5
    assert len(storage.committed_versions(spark, table)) == 2
    # a version without its commit marker (a stopped job) is never read
    os.makedirs(os.path.join(table, "v=99999999999999999999-stopped"))
    assert storage.read_published(spark, table).count() == 5


def test_workspace_uses_the_session_checkpoint_folder(spark):
    root = storage.checkpoint_root(spark)
    assert storage.workspace(spark, "/some/data", "raw").startswith(root)
