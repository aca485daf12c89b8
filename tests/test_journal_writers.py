"""Test that the number of tasks writing journal rows to partitions scales with data size."""

from haulbook.limits import MAX_SCAN_BYTES
from haulbook.schema import LINE_SCHEMA
from haulbook.sources.journal import JournaledSlices
from tests.support import assert_same_rows, data_files, make_df, line


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_SCAN_BYTES.key, "500")
    lines = make_df(
        session, [line(quantity=quantity) for quantity in range(4_000)]
    ).repartition(8)
    table = JournaledSlices(session, str(tmp_path), LINE_SCHEMA)
    table.replace(lines)

    assert len(data_files(tmp_path)) >= 4
    assert_same_rows(table.read(), lines)
