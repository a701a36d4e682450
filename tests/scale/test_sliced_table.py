"""The partitioned region table is written without shuffling each version once per time slice."""

from chronatlas.jobs.partitions import PartitionedRegionTable
from tests.helpers import create_df, logged_tasks, make_version
from tests.scale.probes import sum_shuffle_writes


def test_versions_fan_out_after_final_shuffle(spark, place, tmp_path):
    source_rows = [make_version(n, year_start=2000 + n % 20) for n in range(1000)]
    table = PartitionedRegionTable(spark, place / "sliced")
    with logged_tasks(spark, tmp_path / "log") as tasks:
        table.refresh(create_df(spark, source_rows))
    assert sum_shuffle_writes(tasks) < table.read().count() == 10_500
