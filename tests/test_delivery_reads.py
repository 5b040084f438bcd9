"""Tests that a batch is scanned once each for keys, valid rows and rejects. All data is synthetic."""

import pytest

from siftmill.plans.incremental import IncrementalTable
from siftmill.quality.chain import RuleChain
from siftmill.shop import AS_OF, EVENTS
from siftmill.sources.batches import BatchStore
from tests.building import column, build_raw_table
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("large", [False, True])
def test_load_scans_batch_three_times_and_preserves_validation_results(
    spark, tmp_path, monkeypatch, large
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    first_batch = [{}, {"pais": None}, {"evento_id": None}, {"evento_id": "EVT-1"}]
    last_batch = [
        {"evento_id": "EVT-2"},
        {"evento_id": None},
        {},
        {"evento_id": "EVT-7"},
    ]
    raw_df = build_raw_table(spark, EVENTS, *first_batch, *last_batch)
    cached_before = get_cached_rdd_ids()
    rows = raw_df.collect()
    monkeypatch.setattr("siftmill.quality.chain.is_large", lambda df: large)
    table = IncrementalTable(BatchStore(spark, str(tmp_path)), RuleChain(EVENTS, AS_OF))
    for load_no, batch_rows in enumerate([rows[:4], [], rows[4:]]):
        batch_rdd = spark.sparkContext.parallelize(batch_rows, 2).map(count_read)
        table.load(load_no, spark.createDataFrame(batch_rdd, raw_df.schema))

    assert column(table.read(), "fila") == [1, 7]
    assert column(table.quarantine(), "regla") == ["R6", "R2", "R1", "R1", "R1", "R1"]
    last_steps_df = table.ledger().filter("paso = 11")
    totals_df = last_steps_df.select("load_no", "total_recibidos", "pasan_a_calidad")
    assert_same_rows(totals_df.collect(), [(0, 4, 1), (1, 0, 0), (2, 4, 1)])
    assert rows_read.value == 3 * len(rows)
    assert get_cached_rdd_ids() <= cached_before
