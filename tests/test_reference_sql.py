"""Each job returns exactly the rows its DuckDB reference SQL states."""

from __future__ import annotations

import pytest

from fleetlens.plans import alerts, registry, reports
from tests.compare import assert_same_rows, duck


def _id(case):
    return case[0].__name__


def test_range_end_is_inclusive_at_midnight(spark, tmp_path):
    from tests.builders import T0, message, write_tables
    day = 86_400_000
    # Made-up readings: one at 00:00:00.999 of the day after the range (kept),
    # one at 00:00:01 (dropped).
    root = write_tables(spark, str(tmp_path), sensor_registry=[("A", "kasoku_1", "A1")],
                        sensor_messages=[message(1, T0 + day + 999, "A1", 3000, X=1, Y=1, Z=1),
                                         message(2, T0 + day + 1000, "A1", 3000, X=1, Y=1, Z=1)],
                        threshold_sets=[(1, 2.5, 2.5, 2.5, 20.0, 50.0, "default")])
    rows = reports.export_table(spark, root, "2023-01-29", "2023-01-30").collect()
    assert [r.time for r in rows] == ["00:00:00"]
