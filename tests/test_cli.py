"""End-to-end CLI tests, from CSV input files to written output and exit codes."""

import pyarrow.parquet as pq
import pytest

from haulbook import InvariantError, SliceTable, cli
from haulbook.catalog import get_jobs
from tests.support import data_files, collect_sorted_rows

# Synthetic depot file. The Spanish header has no effect because columns are read by position.
DEPOT_FILE = """\
pais,fecha_proceso,transporte,ruta,tipo_entrega,material,precio,cantidad,unidad
GT,20250114,1,10,ZPRE,AA000001,2.50,2,CS
GT,20250114,1,10,ZPRE,AA000001,2.50,2,CS
GT,20250214,1,10,Z04,AA000001,0.00,3,ST
SV,20250114,2,20,ZVE1,AA000001,2.50,7,ST
SV,20250230,2,20,ZVE1,AA000001,2.50,7,ST
"""


@pytest.fixture
def landing(spark, tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "depot.csv").write_text(DEPOT_FILE)
    return str(tmp_path / "landing")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def published(spark, output_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        SliceTable(spark, output_dir).read(), "country", "process_month", "total_units"
    )


def test_arguments_override_settings_file(spark, landing, output, tmp_path, capsys):
    settings_path = tmp_path / "stage.toml"
    settings_path.write_text(
        f"input_path = '{landing}'\ncountry = 'SV'\nunit_factors = {{ CS = 24 }}"
    )
    options = [
        "--output",
        output,
        "--country",
        "GT",
        "--start-date",
        "",
        "--end-date",
        "20250131",
    ]

    assert cli.main(["run", "--settings", str(settings_path), *options, "--show"]) == 0

    assert published(spark, output) == [("GT", 1, 48)]
    assert "AA000001" in capsys.readouterr().out


def test_completed_backfill_is_skipped_on_rerun(spark, landing, output):
    command = ["backfill", "--input", landing, "--output", output, "--run-id", "first"]
    command += ["--end-date", "2025-02-28"]
    assert cli.main(command) == 0
    files = data_files(output)

    assert cli.main(command) == 0

    assert data_files(output) == files
    assert published(spark, output) == [("GT", 1, 40), ("GT", 2, 3), ("SV", 1, 7)]


def test_reconcile_reports_unpublished_partitions(landing, output, capsys):
    path_args = ["--input", landing, "--output", output]
    cli.main(["run", *path_args, "--country", "SV"])

    assert cli.main(["reconcile", *path_args]) == 0

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|current|1|2025-01-14|2025-01-14|0|" in stdout
    assert "|unpublished|2|2025-01-14|2025-02-14|43|" in stdout


def test_catalog_job_reads_loaded_tables(landing, output, tmp_path):
    data_dir_args = ["--data-dir", str(tmp_path / "tables")]
    assert cli.main(["load", "--input", landing, *data_dir_args]) == 0

    exit_code = cli.main(
        [
            "job",
            "partition_manifest",
            *data_dir_args,
            "--country",
            "SV",
            "--output",
            output,
        ]
    )

    assert exit_code == 0
    assert collect_sorted_rows(pq.read_table(output)) == [("20250114", "SV", 1, 7)]


def test_stream_processes_available_files_and_stops(landing, output, capsys):
    assert cli.main(["stream", "files", "--input", landing, "--output", output]) == 0
    assert "depot.csv" in capsys.readouterr().out
    assert collect_sorted_rows(pq.read_table(f"{output}/quarantine"), "reasons") == [
        ("bad_date",)
    ]


def test_list_prints_all_job_names(capsys):
    assert cli.main(["list"]) == 0
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == sorted(
        get_jobs()
    )


@pytest.mark.parametrize(
    "command",
    [
        "run --input in",
        "run --input in --output out --start-date 2025-02-30",
        "job column_profile --data-dir tables --country GT",
    ],
)
def test_invalid_settings_return_dedicated_exit_code(command, capsys):
    assert cli.main(command.split()) == cli.EXIT_INVALID_SETTINGS
    assert "bad settings" in capsys.readouterr().err


def test_invariant_violation_returns_dedicated_exit_code(
    landing, output, monkeypatch, capsys
):
    def failing_run(spark, settings):
        raise InvariantError(2, {"total_positive": 2})

    monkeypatch.setattr(cli, "run_job", failing_run)
    assert (
        cli.main(["run", "--input", landing, "--output", output])
        == cli.EXIT_INVARIANT_VIOLATED
    )
    assert "total_positive: 2" in capsys.readouterr().err
