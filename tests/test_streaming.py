"""Test streaming jobs against brute-force results, with uneven batches, restarts and crashes."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from siftmill.functions.cells import MISSING_TOKENS
from siftmill.shop import EVENTS, ORDER_LINES, ORDERS
from siftmill.snapshot import Snapshot
from siftmill.sources import files
from siftmill.sources.batches import BatchStore
from siftmill.streaming.activity import AbandonedCarts, HourlyActivity
from siftmill.streaming.cleaning import CleanStream, SalesByCountry
from siftmill.streaming.feeds import read_feed
from siftmill.streaming.integrity import UnmatchedLines
from siftmill.streaming.visits import CustomerVisits
from tests import odd_shop
from tests.building import raw_rows
from tests.comparing import assert_same_rows

TABLES = odd_shop.generate_extracts()
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)


class CrashingStore(BatchStore):
    """Fails once just before committing batch 1, and once just after committing batch 2."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.crashes_left = {1, 2}

    def commit(self, batch, notes=None):
        if batch != 1 or batch not in self.crashes_left:
            super().commit(batch, notes)
        if batch in self.crashes_left:
            self.crashes_left.remove(batch)
            raise OSError("made-up crash")


@pytest.fixture
def store(spark, tmp_path):
    crashing_store = CrashingStore(spark, f"{tmp_path}/store")
    yield crashing_store
    assert not crashing_store.crashes_left


def feed(job, tmp_path, specs, *batches):
    """Write each batch (one list of rows per feed), then resume the job from its checkpoint."""
    for index, batch in enumerate(batches):
        for spec, rows in zip(specs, batch, strict=True):
            odd_shop.write_table(
                tmp_path / spec.name / f"{index}.parquet", spec.name, rows
            )
        streams = [
            read_feed(job.store.spark, f"{tmp_path}/{spec.name}", spec)
            for spec in specs
        ]
        while not all([finishes_successfully(query) for query in job.start(*streams)]):
            pass


def finishes_successfully(query) -> bool:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if "made-up crash" not in str(error):
            raise
        return False
    return True


def split_rows(rows, split_column, *boundaries):
    batches = [[] for _ in range(len(boundaries) + 1)]
    for row in rows:
        batches[sum(row[split_column] > boundary for boundary in boundaries)].append(
            row
        )
    return batches


def feed_events_by_day(job, tmp_path):
    batches = split_rows(TABLES["eventos"], "lote", date(2024, 9, 6), date(2024, 9, 13))
    feed(job, tmp_path, [EVENTS], *([batch] for batch in batches))


def present(rows):
    return [
        {name: None if v in MISSING_TOKENS else v for name, v in row.items()}
        for row in rows
    ]


def get_on_time_events():
    for row in present(TABLES["eventos"]):
        raw_time = row["timestamp_evento"] or ""
        if re.fullmatch(
            r"202\d-(0[189])-\d\d([ T](0\d|1\d|2[0-3]):\d\d:\d\d)?", raw_time
        ):
            event_time = datetime.fromisoformat(raw_time)
            event_type = row["tipo_evento"]
            if 0 <= (row["lote"] - event_time.date()).days <= 7:
                yield row | {
                    "at": event_time,
                    "kind": event_type and event_type.strip().lower(),
                }


def test_streaming_cleaning_matches_batch_cleaning(spark, odd, store, tmp_path):
    job = CleanStream(store, Snapshot(spark, odd.folder).chain(EVENTS))
    batches = split_rows(TABLES["eventos"], "fila", 10**11, 7 * 10**11)
    feed(job, tmp_path, [EVENTS], *([batch] for batch in batches))
    odd.assert_matches(job.read().drop("fila", "load_no"), "clean_events")
    quarantine_sql = "SELECT fila, regla FROM quarantined_rows WHERE tabla = 'eventos'"
    quarantined_df = job.quarantine().select("fila", "regla")
    assert_same_rows(
        quarantined_df.collect(), odd.rows(quarantine_sql, "quarantined_rows")
    )
    received_counts_df = (
        job.ledger().filter("paso = 1").select("load_no", "total_recibidos")
    )
    assert_same_rows(received_counts_df.collect(), enumerate(map(len, batches)))


def test_sales_totals_count_each_clean_order_once(spark, odd, store, tmp_path):
    job = SalesByCountry(store, Snapshot(spark, odd.folder).chain(ORDERS))
    batches = split_rows(TABLES["pedidos"], "fila", 10**11, 7 * 10**11)
    feed(job, tmp_path, [ORDERS], *([batch] for batch in batches))
    totals_sql = """SELECT fecha_pedido, pais_envio, count(*), sum(total_neto) FROM folded_orders
        WHERE fecha_pedido IS NOT NULL GROUP BY ALL"""
    assert_same_rows(job.read().collect(), odd.rows(totals_sql, "folded_orders"))


def test_hourly_counts_ignore_duplicates_and_quarantine_invalid_event_times(
    store, tmp_path
):
    job = HourlyActivity(store)
    feed_events_by_day(job, tmp_path)
    on_time = list(get_on_time_events())
    deduped = {
        (e["at"].replace(minute=0, second=0), e["kind"], e["evento_id"])
        for e in on_time
    }
    counts = Counter(event[:2] for event in deduped if None not in event)
    assert_same_rows(
        job.read().collect(), [(*key, count) for key, count in counts.items()]
    )
    rejected = {row["fila"] for row in TABLES["eventos"]} - {
        row["fila"] for row in on_time
    }
    assert_same_rows(
        job.set_aside().select("fila").collect(), [[row_id] for row_id in rejected]
    )


def test_late_events_extend_and_merge_visits(store, tmp_path):
    job = CustomerVisits(store)
    feed_events_by_day(job, tmp_path)
    visits_by_customer = defaultdict(list)
    for event in sorted(get_on_time_events(), key=lambda event: event["at"]):
        visits = visits_by_customer[event["cliente_id"]]
        if not visits or event["at"] - visits[-1][-1] > HALF_HOUR:
            visits.append([])
        visits[-1].append(event["at"])
    expected = [
        (
            customer_id,
            times[0],
            times[-1],
            int((times[-1] - times[0]).total_seconds()),
            len(times),
        )
        for customer_id, visits in visits_by_customer.items()
        for times in visits
        if customer_id is not None
    ]
    assert_same_rows(job.read().collect(), expected)


def test_late_purchases_retract_cart_abandonment(store, tmp_path):
    job = AbandonedCarts(store)
    feed_events_by_day(job, tmp_path)
    events = [
        (e["session_id"], e["producto_id"], e["at"], e["kind"])
        for e in get_on_time_events()
    ]
    end_events = [
        event for event in events if event[3] in ("purchase", "remove_from_cart")
    ]
    expected = {
        add[:3]
        for add in events
        if add[3] == "add_to_cart" and None not in add
        if not any(
            end[:2] == add[:2] and add[2] <= end[2] <= add[2] + HOUR
            for end in end_events
        )
    }
    assert_same_rows(job.read().collect(), expected)


@pytest.mark.parametrize("orders_ahead", [True, False])
def test_unmatched_lines_are_independent_of_feed_arrival_order(
    store, tmp_path, orders_ahead
):
    early = (date(2000, 1, 1), date(2022, 1, 1))
    late = (date(2022, 1, 10), date(2024, 11, 1))
    order_batches = split_rows(
        TABLES["pedidos"], "lote", *(late if orders_ahead else early)
    )
    line_batches = split_rows(
        TABLES["detalle_pedidos"], "lote", *(early if orders_ahead else late)
    )
    job = UnmatchedLines(store)
    feed(
        job,
        tmp_path,
        [ORDERS, ORDER_LINES],
        *zip(order_batches, line_batches, strict=True),
    )

    arrival_dates = defaultdict(list)
    for order in present(TABLES["pedidos"]):
        arrival_dates[order["pedido_id"]].append(order["lote"])
    arrival_dates[None] = []
    expected = [
        (line["fila"], line["lote"], line["item_id"], line["pedido_id"])
        for line in present(TABLES["detalle_pedidos"])
        if all(
            abs(day - line["lote"]).days > 30
            for day in arrival_dates[line["pedido_id"]]
        )
    ]
    assert_same_rows(job.read().collect(), expected)


def test_polling_job_reads_new_csv_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = CustomerVisits(BatchStore(spark, f"{tmp_path}/store"))
    (query,) = job.start(
        read_feed(spark, f"{tmp_path}/feed", EVENTS, "csv"), "100 milliseconds"
    )
    events = [
        {"timestamp_evento": f"2024-06-01 {time}"} for time in ("10:00:00", "10:30:00")
    ]
    try:
        for row in raw_rows(EVENTS, events):
            text = f"{','.join(row)}\n{','.join(map(str, row.values()))}\n"
            files.create_file(spark, f"{tmp_path}/feed/{row['fila']}.csv", text)
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().select("visit_seconds", "event_rows").collect() == [(1800, 2)]


def test_out_of_order_batch_fails_job(spark, tmp_path):
    earlier = {"lote": date(2024, 6, 1)}
    job = CustomerVisits(BatchStore(spark, f"{tmp_path}/store"))
    with pytest.raises(
        StreamingQueryException, match="arrived after rows of 2024-06-02"
    ):
        feed(
            job,
            tmp_path,
            [EVENTS],
            [raw_rows(EVENTS, [{}])],
            [raw_rows(EVENTS, [earlier], 2)],
        )
    assert job.read().first().event_rows == 1


@pytest.mark.parametrize("kind", [HourlyActivity, AbandonedCarts])
def test_batch_behind_watermark_fails_job_instead_of_being_dropped(
    spark, tmp_path, kind
):
    def make_batch(row_id, day):
        event = {
            "lote": day,
            "timestamp_evento": f"{day} 10:00:00",
            "tipo_evento": "add_to_cart",
        }
        return [raw_rows(EVENTS, [event], row_id)]

    days = [date(2024, 6, 1), date(2024, 6, 2), date(2024, 5, 1)]
    job = kind(BatchStore(spark, f"{tmp_path}/store"))
    with pytest.raises(
        StreamingQueryException, match="rows of 2024-05-01 arrived after"
    ):
        feed(job, tmp_path, [EVENTS], *map(make_batch, range(1, 4), days))
    assert job.read().count() == 2
