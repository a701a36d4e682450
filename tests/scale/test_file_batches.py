"""Check that file-writing tasks receive batches of at most a few megabytes."""

from chronatlas.plans.tasks import map_batches


def test_map_batches_limits_batch_size_for_large_rows(spark):
    df = (
        spark.newSession()
        .range(0, 400, 1, 1)
        .selectExpr("repeat(string(id % 9), 100000)")
    )

    def measure_batches(batches):
        return ({"n_rows": len(batch), "n_bytes": batch.nbytes} for batch in batches)

    batch_sizes = map_batches(
        df, measure_batches, "n_rows long, n_bytes long"
    ).collect()
    assert sum(batch.n_rows for batch in batch_sizes) == 400
    assert max(batch.n_bytes for batch in batch_sizes) < 5 << 20
