"""Alerts for monthly hospital reports that are not in by their deadline.

A facility owes every month after the first it reported, each within 60 days of the month's first day.
The state of a facility is the next month it owes, the arrivals of later months, and the
months it was alerted for that may still come. An event-time timer wakes it when the stream's clock,
the latest arrival of any facility, has passed the next deadline, so no further row of its own is needed.
State, timers and output are committed together with each batch: a restarted stream raises no alert twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from lakecheck.streaming import ingest

ALERTS = "CNES string, COMP string, prazo timestamp, recebido_em timestamp"
#: The next month owed, the first arrivals of that and later months, and the months alerted for that may still come.
REPORTS = "owed string, arrived map<string,bigint>, missed array<string>"
DAYS = 60
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def deadline(month: str) -> datetime:
    return datetime(int(month[:4]), int(month[4:]), 1, tzinfo=timezone.utc) + timedelta(days=DAYS)


def following(month: str) -> str:
    year, number = divmod(int(month[:4]) * 12 + int(month[4:]), 12)
    return f"{year:04d}{number + 1:02d}"


def moment(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


class OwedReports(StatefulProcessor):
    """The reports a facility owes; arrivals are microseconds since 1970.

    One value holds all that is known of a facility, since every call to the state store costs far more than
    the work on it: it is read and written once each time, however many months there are.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.reports = handle.getValueState("reports", REPORTS)

    def wake_after(self, month: str) -> None:
        self.handle.registerTimer((deadline(month) - EPOCH) // timedelta(milliseconds=1) + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        first: dict[str, int] = {}
        for row in rows:
            if row.mes is not None:
                first[row.mes] = min(row.chegada, first.get(row.mes, row.chegada))
        if not first:
            return
        known = self.reports.get()
        if known is None:
            owed, arrived, missed = following(min(first, key=lambda month: (first[month], month))), {}, set()
            self.wake_after(owed)
        else:
            owed, arrived, missed = known[0], dict(known[1]), set(known[2])
        late = missed & first.keys()
        for month, arrival in first.items():
            if month >= owed:
                arrived.setdefault(month, arrival)
        self.reports.update((owed, arrived, sorted(missed - late)))
        for month in late:
            yield Row(CNES=key[0], COMP=month, prazo=deadline(month), recebido_em=moment(first[month]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        clock = EPOCH + timedelta(milliseconds=timerValues.getCurrentWatermarkInMs())
        month, arrived, missed = self.reports.get()
        arrived, missed, alerts = dict(arrived), list(missed), []
        while (due := deadline(month)) < clock:
            arrival = arrived.pop(month, None)
            if arrival is None:
                missed.append(month)
            if arrival is None or moment(arrival) > due:
                alerts.append(Row(CNES=key[0], COMP=month, prazo=due, recebido_em=moment(arrival)))
            month = following(month)
        self.reports.update((month, arrived, missed))
        self.wake_after(month)
        yield from alerts

    def close(self) -> None:
        pass


def alert_missing_reports(spark: SparkSession, path: str, schema: StructType, sink: str, checkpoint: str) -> StreamingQuery:
    """Watch hospital reports that arrive under ``path``, in order of arrival, and append alerts to ``sink``.

    A report that comes after its alert adds a row with its arrival; :func:`raised_alerts` puts them together.
    The stream has a session of its own, since its state needs the RocksDB state store.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    month = F.when(F.regexp_like("COMP", F.lit(r"^(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])\z")), F.col("COMP"))
    # Rows that report no month stay, since they move the clock.
    rows = ingest.file_stream(session, path, schema).withWatermark("recebido_em", "0 seconds")
    rows = rows.select("CNES", month.alias("mes"), F.unix_micros("recebido_em").alias("chegada"), "recebido_em")
    alerts = rows.groupBy("CNES").transformWithState(OwedReports(), ALERTS, "Append", "EventTime")
    writer = alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def raised_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """One row for each facility and month alerted, with the report's first arrival if it came after all."""
    rows = spark.read.schema(ALERTS).parquet(sink)
    return rows.groupBy("CNES", "COMP", "prazo").agg(F.min("recebido_em").alias("recebido_em"))


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------

MISSING_REPORTS_SQL = """
WITH r AS (SELECT CNES, COMP, min(recebido_em) AS t FROM leitos_raw WHERE regexp_full_match(COMP, '(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])') GROUP BY ALL),
f AS (SELECT CNES, min((t, COMP))[2] AS primeiro FROM (SELECT CNES, COMP, t FROM r) GROUP BY CNES),
m AS (SELECT strftime(d, '%Y%m') AS COMP, (d + INTERVAL 60 DAY)::TIMESTAMPTZ AS prazo FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 MONTH) x(d))
SELECT f.CNES, m.COMP, m.prazo, r.t FROM f JOIN m ON m.COMP > f.primeiro LEFT JOIN r ON r.CNES = f.CNES AND r.COMP = m.COMP
WHERE m.prazo < (SELECT max(recebido_em) FROM leitos_raw) AND (r.t IS NULL OR r.t > m.prazo)
"""
