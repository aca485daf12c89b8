"""Tests for CSV sources, the line archive and the shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import array_repeat, lit, repeat

from haulbook import Settings, SettingsError, SliceTable, load_settings, summarize
from haulbook.catalog import get_jobs
from haulbook.plans.job import SPANISH_INPUT_SETTINGS
from haulbook.quality.headers import HeaderError, load_by_header, read_input
from haulbook.schema import LINE_COLUMNS
from haulbook.sources.csv_files import read_csv_files
from haulbook.sources.folders import SKIP_CHECKSUM_FILES
from haulbook.sources.line_archive import archive_files, restore_files
from haulbook.sources.workspace import materialize, measure, shared_root, workspace
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    make_df,
    line,
    collect_sorted_rows,
    write_tables,
)

LINES = [
    "header",
    *(f"GT,20250114,1,1,ZPRE,AA000001,1.00,{n},ST" for n in range(1, 31)),
]


def test_archive_preserves_line_numbers_across_file_splits(spark, tmp_path):
    csv_lines = [*LINES, "", LINES[1]]
    (tmp_path / "depot.csv").write_text("\r\n".join(csv_lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    archive_df = archive_files(session, str(tmp_path))

    assert sorted(collect_sorted_rows(archive_df, "line_no", "line_text")) == list(
        enumerate(csv_lines, start=1)
    )


def test_restore_splits_large_file_without_losing_lines(spark, tmp_path):
    archive_df = make_df(spark, make_archive_rows({"depot.csv": LINES}), "delivery_csv")
    restore_files(archive_df, str(tmp_path), lines_per_part=7)

    quantities = collect_sorted_rows(read_csv_files(spark, str(tmp_path)), "quantity")

    assert len(list(tmp_path.glob("part=*"))) == 5
    assert sorted(quantities) == [(n,) for n in range(1, 31)]


def test_swapped_columns_raise_only_with_header_validation(spark, tmp_path):
    header = ",".join(LINE_COLUMNS)
    swapped_header = header.replace("transport_id,route_id", "route_id,transport_id")
    (tmp_path / "declared.csv").write_text(f"{header}\n{LINES[1]}")
    strict_settings = Settings(input_path=str(tmp_path), check_headers=True)
    assert len(read_input(spark, strict_settings).collect()) == 1

    (tmp_path / "swapped.csv").write_text(f"{swapped_header}\n{LINES[1]}")
    assert len(read_csv_files(spark, str(tmp_path)).collect()) == 2
    with pytest.raises(HeaderError, match="swapped.csv"):
        read_input(spark, strict_settings)


@pytest.mark.parametrize(
    "name",
    ["scan_csv", "delivery_job", "delivery_job_one_country", "stream_csv_ingest"],
)
def test_ignores_one_million_extra_fields(spark, tmp_path_factory, name):
    well_formed_lines = [
        LINES[1],
        '"SV","20240114",1,1,ZPRE,AA000001,1.00,2,"CS"',
        'GT,"a,b",,,,,,,',
    ]

    def run_job(extra_fields: str):
        archive_rows = make_archive_rows(
            {
                "depot.csv": [
                    text + extra_fields for text in ("header", *well_formed_lines)
                ]
            }
        )
        input_dir = write_tables(
            tmp_path_factory.mktemp("wide"), delivery_csv=archive_rows
        )
        return get_jobs()[name](spark, input_dir)

    expected = run_job("").toArrow()
    assert expected.num_rows
    assert_same_rows(run_job("," * 1_000_000), expected)


def test_column_aliases_apply_to_tables_and_csv_headers(spark, tmp_path, caplog):
    header = "País,Fecha Proceso,transporte,ruta,tipo-entrega,material,precio,cantidad,unidad"
    lines_df = make_df(spark, [line(route_id=1, unit_price=1, quantity=1)])
    reordered_lines = [
        ",".join(text.split(",")[::-1]) + ",x,x" for text in (header, LINES[1])
    ]
    (tmp_path / "backwards.csv").write_text("\n".join(reordered_lines))
    (tmp_path / "twice.csv").write_text(f"{header},country\n{LINES[2]}")
    archive_df = make_df(
        spark, make_archive_rows({"depot.csv": [header, LINES[1]]}), "delivery_csv"
    )
    spanish_settings = load_settings(
        Path(__file__).parents[1] / "config" / "spanish_input.toml"
    )

    assert spanish_settings == SPANISH_INPUT_SETTINGS
    assert_same_rows(
        summarize(lines_df.toDF(*header.split(",")), spanish_settings),
        summarize(lines_df),
    )
    assert_same_rows(
        read_input(spark, spanish_settings.override(input_path=str(tmp_path))), lines_df
    )
    assert "refused 1 files" in caplog.text
    assert_same_rows(
        load_by_header(archive_df, spanish_settings)[0].drop("file_name"), lines_df
    )
    assert load_by_header(archive_df)[0].isEmpty()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_workspace_cleans_up_only_its_own_tables(spark):
    def materialize_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(1, numPartitions=1)).inputFiles()[0]).path
        )

    existing_file = materialize_file()
    with pytest.raises(InterruptedError), workspace(spark):
        outer_file = materialize_file()
        with workspace(spark):
            inner_file = materialize_file()
        assert outer_file.exists() and not inner_file.exists()
        raise InterruptedError

    assert (
        existing_file.exists()
        and materialize_file().exists()
        and not outer_file.exists()
    )


def test_writes_checksum_files_unless_disabled(spark, tmp_path):
    no_checksum_session = spark.newSession()
    no_checksum_session.conf.set(SKIP_CHECKSUM_FILES, "true")
    for session, expected_count in ((spark, 1), (no_checksum_session, 0)):
        SliceTable(session, str(tmp_path)).write(summarize(make_df(session, [line()])))
        assert len(list(tmp_path.rglob(".*.parquet.crc"))) == expected_count


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        shared_root(SimpleNamespace(sparkContext=cluster_context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_measure_returns_uncompressed_size(spark):
    compressible_df = spark.range(100).select(
        repeat(lit("x"), 4_000).alias("note"),
        array_repeat("id", 500).alias("numbers"),
        lit(None).cast("string").alias("nothing"),
    )
    _, row_count, byte_count = measure(compressible_df)
    assert row_count == 100
    assert byte_count >= 100 * (4_000 + 8 * 500)
