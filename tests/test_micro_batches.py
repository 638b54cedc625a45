"""What micro-batches add to a stored table."""

from __future__ import annotations

from skupulse.plans.store import TableStore


def test_a_replayed_micro_batch_replaces_what_it_added(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(3)
    store.write_batch("counts", 0, rows)
    store.write_batch("counts", 1, spark.range(10, 12))
    assert store.write_batch("counts", 1, spark.range(10, 11)).count() == 1
    assert sorted(r.id for r in store.read_batches("counts", 1, rows.schema).collect()) == [0, 1, 2, 10]
    assert store.read_batches("counts", 0, rows.schema).count() == 3
