"""Reports on extract files whose rows have stopped arriving. All rows are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest

from caresift.streaming.complete_files import report_complete_files

SCHEMA = "clinic_id string, source_file string, loaded_at timestamp_ntz"
START = datetime(2026, 3, 27)  # clocks change on the 29th in many places


def batches(rows, quiet_for):
    found, now = [], max(t for *_, t in rows)
    for clinic, name in sorted({r[:2] for r in rows}):
        times, total, number, start = sorted(t for c, n, t in rows if (c, n) == (clinic, name)), 0, 0, 0
        for i, t in enumerate(times):
            if i + 1 == len(times) or times[i + 1] - t >= quiet_for:
                number, total = number + 1, total + i + 1 - start
                if t + quiet_for <= now:
                    found.append((clinic, name, number, i + 1 - start, total, times[start], t))
                start = i + 1
    return found


@pytest.mark.parametrize("cuts", [[], [40], [13, 14, 80]])
def test_deliveries_and_restarts_change_nothing(spark, tmp_path, cuts):
    rnd = random.Random(7)
    quiet_for = timedelta(days=1)
    rows = [("C1", "a", START), ("C1", "a", START + timedelta(days=1)), ("C1", "a", START + timedelta(days=2, microseconds=-1))]
    rows += [(rnd.choice(["C1", "C2"]), rnd.choice("abc"), START + timedelta(hours=rnd.randrange(24 * 12))) for _ in range(97)]
    rows.sort(key=lambda r: r[2])
    reported = []
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        part = spark.createDataFrame(rows[a:b], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        result = report_complete_files(spark, str(tmp_path / "landing"), part.schema, str(tmp_path / "run"), quiet_for).collect()
        assert set(reported) <= {tuple(r) for r in result}  # what was reported stays
        reported = [tuple(r) for r in result]
    assert sorted(reported) == batches(rows, quiet_for) and len(reported) > 8
