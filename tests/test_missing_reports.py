"""Alerts for hospital reports that miss their deadline, over a stream that restarts."""

from __future__ import annotations

from datetime import datetime, timezone
from types import SimpleNamespace

from pyspark.sql import Row

from lakecheck.streaming import deliveries


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_alerts_without_further_rows_and_only_once(spark, tmp_path):
    schema = "CNES string, COMP string, recebido_em timestamp"
    batches = [
        [("a", "202501", at("2025-02-01")), ("b", "202501", at("2025-02-01")), ("b", "202501", at("2025-02-01"))],
        # 'b' is silent from here on; 202502 of 'a' is in time, 202503 comes late. A header line moves the clock.
        [("a", "202502", at("2025-03-10")), ("CNES", "COMP", at("2025-04-02T01:00")), ("c", "202412", at("2025-04-03"))],
        [("a", "202503", at("2025-05-20")), ("a", "202504", at("2025-05-20"))],
        [("b", "202502", at("2025-06-01"))],
    ]
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    for number, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(f"{landing}/{number}")
        deliveries.alert_missing_reports(spark, f"{landing}/*", df.schema, sink, checkpoint).awaitTermination(60)
        if number == 1:
            early = {(r.CNES, r.COMP) for r in deliveries.raised_alerts(spark, sink).collect()}
            assert early == {("b", "202502"), ("c", "202501"), ("c", "202502")}
    found = {(r.CNES, r.COMP): r.recebido_em for r in deliveries.raised_alerts(spark, sink).collect()}
    owed = {"a": ["202503"], "b": ["202502", "202503", "202504"], "c": ["202501", "202502", "202503", "202504"]}
    assert set(found) == {(facility, month) for facility, months in owed.items() for month in months}
    assert found["b", "202502"] is not None and found["a", "202503"] is not None and found["b", "202503"] is None


class CountedState:
    """The state of one facility in memory, counting the calls."""

    def __init__(self):
        self.calls, self.value = 0, None

    def getValueState(self, name, schema):
        return self

    def registerTimer(self, millis):
        self.calls += 1

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_calls_to_the_state_do_not_grow_with_the_months():
    state, reports = CountedState(), deliveries.OwedReports()
    reports.init(state)
    months = [f"{year}{month:02d}" for year in range(2015, 2025) for month in range(1, 13)]
    rows = [Row(mes=m, chegada=int(at(f"{m[:4]}-{m[4:]}-28").timestamp() * 1e6)) for m in months if m != "202006"]
    assert list(reports.handleInputRows(("a",), iter(rows), None)) == []
    clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: int(at("2024-12-31").timestamp() * 1000))
    assert [r.COMP for r in reports.handleExpiredTimer(("a",), clock, None)] == ["202006"]
    assert state.calls <= 6
