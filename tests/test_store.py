"""Stores of stream results: repeated batches change nothing, compaction keeps the sums."""

from termsift.streaming.store import CountLog, Updates


def test_count_log_sums_deltas_across_compactions(spark, out_dir):
    log = CountLog(spark, f"{out_dir}/counts", "k string, n bigint", ["k"], ["n"], compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1)], [("b", 1), ("c", 1)], [("a", 1)]]
    for batch_id, rows in enumerate(batches):
        log.commit(spark.createDataFrame(rows, "k string, n bigint"), batch_id)
    log.commit(spark.createDataFrame([("a", 100)], "k string, n bigint"), 1)  # a replay of batch 1
    got = {r["k"]: r["n"] for r in log.read().collect()}
    assert got == {"a": 5, "b": 3, "c": 2}
    kinds = [r["kind"] for r in log._rows()]
    assert kinds.count("delta") == 5 and kinds.count("base") >= 2


def test_empty_count_log(spark, out_dir):
    log = CountLog(spark, f"{out_dir}/empty", "k string, n bigint", ["k"], ["n"])
    assert log.read().count() == 0 and not log.committed(0)


def test_updates_keep_the_last_row_of_a_key_and_the_last_batch(spark, out_dir):
    table = Updates(spark, f"{out_dir}/updates", "k string, n bigint")
    assert table.latest("k").collect() == [] and table.last_batch().collect() == []
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("a", 2)], [("a", 10), ("c", 1)]]
    for batch_id, rows in zip([0, 1, 1, 10], batches):  # batch 1 runs twice
        table.write(spark.createDataFrame(rows, "k string, n bigint"), batch_id)
    assert sorted(map(tuple, table.latest("k").collect())) == [("a", 10), ("b", 1), ("c", 1)]
    assert sorted(map(tuple, table.last_batch().collect())) == [("a", 10), ("c", 1)]
