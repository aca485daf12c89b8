"""Test the target table's state after a successful run, failed validation, crash or restart."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit, raise_error, sequence, when

from haulbook import (
    InvariantError,
    Settings,
    SettingsError,
    SliceTable,
    publish,
    summarize,
)
from haulbook.plans.clean_table import CleanTable
from haulbook.plans.exports import export_bare_folders, read_bare_folders
from haulbook.plans.periods import publish_in_periods
from haulbook.plans.reruns import refresh_slices
from haulbook.plans.resends import supersede_slices
from haulbook.plans.run_requests import publish_requests
from haulbook.plans.stored import PartialPublishError, publish_by_country
from haulbook.schema import SPANISH_NAMES
from haulbook.sources.slices import read_plain_folders
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    line,
    collect_sorted_rows,
)

THREE_SLICES = [line(), line(country="SV"), line(process_date="20250215")]


@pytest.fixture
def target(spark, tmp_path) -> SliceTable:
    return SliceTable(spark, str(tmp_path / "totals"))


@pytest.fixture
def totals(spark):
    return summarize(make_df(spark, THREE_SLICES))


def slice_paths(files: set[str]) -> set[str]:
    return {str(Path(file).parent) for file in files}


def with_no_units_in_sv(totals_df):
    invalid_units = when(col("country") == "SV", 0).otherwise(col("total_units"))
    return totals_df.withColumn("total_units", invalid_units)


def test_publish_overwrites_only_partitions_in_input(spark, totals, target):
    assert publish(totals, target) == 3
    files_before = data_files(target.folder)
    assert slice_paths(files_before) == {
        "day=20250114/country=GT",
        "day=20250114/country=SV",
        "day=20250215/country=GT",
    }

    publish(summarize(make_df(spark, [line(country="SV", route_id=11)])), target)

    assert slice_paths(files_before ^ data_files(target.folder)) == {
        "day=20250114/country=SV"
    }
    assert collect_sorted_rows(target.read(), "country", "route_id") == [
        ("GT", 10),
        ("GT", 10),
        ("SV", 11),
    ]
    assert not totals.is_cached


def test_countries_can_be_published_concurrently(totals, target):
    country_dfs = [totals.filter(col("country") == country) for country in ("GT", "SV")]
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(lambda df: publish(df, target), country_dfs)) == [2, 1]
    assert_same_rows(target.read(), totals)


def test_invariant_violation_aborts_before_any_write(totals, target):
    with pytest.raises(
        InvariantError, match="total_positive: 1, total_covers_classes: 1"
    ) as exc:
        publish(with_no_units_in_sv(totals), target)
    assert exc.value.failing_rows == 1
    assert not Path(target.folder).exists()


def test_failed_country_does_not_block_others(totals, target):
    with pytest.raises(PartialPublishError, match="total_positive: 1") as exc:
        publish_by_country(with_no_units_in_sv(totals), target)
    statuses = collect_sorted_rows(exc.value.outcome, "country", "status")
    assert statuses == [("GT", "published"), ("SV", "stopped")]
    assert collect_sorted_rows(target.read(), "country") == [("GT",), ("GT",)]


def test_failed_write_leaves_target_unchanged(totals, target):
    target.write(totals)
    files_before = data_files(target.folder)
    failing_expr = when(col("country") == "SV", raise_error("task lost")).otherwise(
        "ST"
    )
    with pytest.raises(SparkRuntimeException, match="task lost"):
        target.write(totals.withColumn("base_unit", failing_expr))
    assert data_files(target.folder) == files_before


def test_skewed_partition_of_identical_rows_is_split_across_tasks(
    cramped_spark, tmp_path
):
    totals_df = summarize(make_df(cramped_spark, THREE_SLICES))
    copies = when(col("country") == "SV", 600).otherwise(1)
    skewed_df = totals_df.withColumn("copy", explode(sequence(lit(1), copies)))
    target = SliceTable(cramped_spark, str(tmp_path))

    assert publish(skewed_df.repartition(6, "copy").drop("copy"), target) == 602

    row_counts = [
        pq.read_metadata(tmp_path / file).num_rows for file in data_files(tmp_path)
    ]
    assert sum(row_counts) == 602
    assert max(row_counts) < 200


def test_filtered_reads_prune_other_partitions(totals, target):
    target.write(totals)
    for file in data_files(target.folder):
        if not file.startswith("day=20250114/country=GT/"):
            # Corrupt the file so that any reader that opens it fails.
            Path(target.folder, file).write_text("not parquet")

    partition_df = target.read_slice("2025-01-14", "GT")
    assert collect_sorted_rows(partition_df, "country", "day") == [("GT", "20250114")]
    assert collect_sorted_rows(target.read_slice("20250115", "GT")) == []
    assert collect_sorted_rows(target.read_slice("20250114", "gt")) == []
    january_settings = Settings(end_date="2025-01-31", country="GT")
    assert_same_rows(target.read_run(january_settings), partition_df.drop("day"))


def test_column_name_mapping_round_trips(spark, totals, tmp_path):
    target = SliceTable(spark, str(tmp_path), column_names=SPANISH_NAMES)
    publish(totals, target)
    for file in data_files(tmp_path):
        assert pq.read_schema(tmp_path / file).names == list(SPANISH_NAMES.values())
    assert_same_rows(target.read(), totals)


def test_migrates_totals_from_non_hive_layout(spark, totals, target, tmp_path):
    legacy = totals.toArrow().rename_columns(SPANISH_NAMES)
    for i, row in enumerate(legacy.to_pylist()):
        folder = tmp_path / "older" / f"{row['fecha_proceso']:%Y%m%d}" / row["pais"]
        folder.mkdir(parents=True)
        pq.write_table(
            legacy.take([i]).append_column("extra", [["x"]]), folder / "0.parquet"
        )

    publish(read_plain_folders(spark, str(tmp_path / "older"), SPANISH_NAMES), target)

    assert_same_rows(target.read(), totals)


def test_late_arriving_lines_rewrite_only_affected_partitions(spark, totals, target):
    publish(totals, target)
    files_before = data_files(target.folder)
    late_lines = [
        line(unit="CS"),
        line(country="SV", quantity=0),
        line(process_date="20260101"),
    ]
    all_lines_df = make_df(spark, THREE_SLICES + late_lines)

    refresh_slices(all_lines_df, make_df(spark, late_lines), target)

    assert slice_paths(files_before ^ data_files(target.folder)) == {
        "day=20250114/country=GT"
    }
    assert_same_rows(target.read(), summarize(all_lines_df))


def test_queued_requests_publish_only_requested_partitions_once(spark, target):
    queue = [
        {"request_id": 1, "country": "GT", "end_date": "20250131"},
        {
            "request_id": 2,
            "country": "GT",
            "start_date": "2025-01-14",
            "end_date": "2025-01-14",
        },
        {"request_id": 3, "country": "SV", "start_date": "20250115"},
        {"request_id": 4, "start_date": "20250132"},
    ]
    requests_df = make_df(spark, queue, "run_requests")
    assert publish_requests(requests_df, make_df(spark, THREE_SLICES), target) == 1
    assert slice_paths(data_files(target.folder)) == {"day=20250114/country=GT"}


def test_restart_resumes_unfinished_periods(spark, target):
    lines_df = make_df(spark, [*THREE_SLICES, line(process_date="20250331")])
    q1_settings = Settings(end_date=date(2025, 3, 31))

    def crash_in_february(period):
        if period.first.month == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_in_periods(
            lines_df, target, "q1", q1_settings, on_published=crash_in_february
        )
    january_files = {
        file for file in data_files(target.folder) if file.startswith("day=202501")
    }
    # Simulate an interrupted write: one truncated file in the target and one in staging.
    for partition_dir in (
        "day=20250215/country=GT",
        ".spark-staging-1/day=20250331/country=GT",
    ):
        Path(target.folder, partition_dir).mkdir(parents=True, exist_ok=True)
        Path(target.folder, partition_dir, "part-torn.parquet").write_text("PAR1")

    resumed_periods = publish_in_periods(lines_df, target, "q1", q1_settings)

    assert [period.first.month for period in resumed_periods] == [2, 3]
    assert january_files and january_files <= data_files(target.folder)
    assert_same_rows(target.read(), summarize(lines_df, q1_settings))
    assert publish_in_periods(lines_df, target, "q1", q1_settings) == []


def test_rejects_path_traversal_in_run_id(spark, target):
    with pytest.raises(SettingsError):
        publish_in_periods(make_df(spark, [line()]), target, "../elsewhere")


def resent(spark, revision: int, *lines: dict):
    return make_df(
        spark, [fields | {"revision": revision} for fields in lines], "delivery_resends"
    )


def test_extracts_can_be_applied_twice_and_out_of_order(spark):
    history_df = make_df(spark, [line(), line(country="SV"), line(country=None)])
    for revision in (2, 1, 2):
        history_df = supersede_slices(
            history_df, resent(spark, revision, line(quantity=revision))
        )
    assert collect_sorted_rows(history_df, "country", "quantity", "revision") == [
        ("GT", 2, 2),
        ("SV", 5, 0),
        (None, 5, 0),
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = CleanTable(spark, str(tmp_path))
    unaffected_lines = [line(process_date="20250115"), line(country="SV")]
    table.create(
        make_df(spark, [line(quantity=1), line(quantity=2), *unaffected_lines])
    )
    files_before = data_files(tmp_path)
    extract = [line(quantity=1, unit_price=None), line(quantity=2), line(quantity=3)]

    table.merge(resent(spark, 2, *extract))
    merged = table.read().toArrow()
    table.merge(
        resent(spark, 2, *extract).union(resent(spark, 1, line(quantity=1, unit="CS")))
    )

    assert collect_sorted_rows(merged, "quantity", "merge_action") == [
        (1, "updated"),
        (2, "unchanged"),
        (3, "inserted"),
        (5, "kept"),
        (5, "kept"),
    ]
    assert_same_rows(table.read(), merged)
    assert slice_paths(files_before ^ data_files(tmp_path)) == {
        "day=20250114/country_label=GT"
    }
    with pytest.raises(FileExistsError):
        table.create(make_df(spark, [line()]))


def test_merge_keeps_preferred_duplicate_when_revision_spans_two_batches(
    spark, tmp_path
):
    table = CleanTable(spark, str(tmp_path / "new"))
    table.merge(resent(spark, 1, line(quantity=1), line(quantity=2, unit="CS")))
    table.merge(resent(spark, 1, line(quantity=1, unit="CS"), line(quantity=2)))
    assert (
        collect_sorted_rows(table.read(), "unit", "merge_action")
        == [("CS", "inserted")] * 2
    )


@pytest.mark.parametrize("stop", ["while staging", "while swapping"])
def test_interrupted_merge_recovers_on_rerun_without_data_loss(
    either_spark, tmp_path, monkeypatch, stop
):
    folder = tmp_path / "lines"
    CleanTable(either_spark, str(folder)).create(
        make_df(either_spark, [line(quantity=1)])
    )
    extract_df = resent(either_spark, 1, line(quantity=2))

    def crash(*_):
        if stop == "while swapping":
            shutil.rmtree(folder / "day=20250114")
        raise InterruptedError

    step = (
        "journal.replace_partitions"
        if stop == "while swapping"
        else "folders.Folder.touch"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"haulbook.sources.{step}", crash)
        CleanTable(either_spark, str(folder)).merge(extract_df)
    table = CleanTable(either_spark, str(folder))
    table.merge(extract_df)
    table.merge(resent(either_spark, 2, line(quantity=3)))

    assert collect_sorted_rows(table.read(), "quantity", "revision") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_export_overwrites_only_partitions_in_input(spark, tmp_path):
    folder = tmp_path / "it's 100% bare"
    for lines in ([line(), line(country="SV")], [line(quantity=7)], [line(quantity=7)]):
        export_bare_folders(summarize(make_df(spark, lines)), str(folder))

    assert slice_paths(data_files(folder)) == {"20250114/GT", "20250114/SV"}
    assert {len(pq.read_schema(folder / file)) for file in data_files(folder)} == {14}
    assert collect_sorted_rows(
        read_bare_folders(spark, str(folder)), "pais", "total_unidades"
    ) == [
        ("GT", 7),
        ("SV", 5),
    ]
    assert spark.catalog.listTables() == []
