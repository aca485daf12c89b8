"""Test settings precedence and that invalid settings are rejected before any data is read."""

from datetime import date
from pathlib import Path

import pytest

from haulbook.plans.periods import Period, split_into_periods
from haulbook.schema import SPANISH_NAMES
from haulbook.settings import DEFAULTS, Settings, SettingsError, load_settings

CONFIG = Path(__file__).parents[1] / "config"


def test_bundled_config_files_match_code():
    assert load_settings(CONFIG / "defaults.toml") == DEFAULTS
    assert load_settings(CONFIG / "spanish_columns.toml").column_names == SPANISH_NAMES
    load_settings(CONFIG / "local.toml").require_paths()


def test_later_layers_take_precedence_and_empty_overrides_are_ignored(tmp_path):
    (tmp_path / "base.toml").write_text(
        'country = "GT"\nend_date = 2025-06-30\ninput_path = "a"'
    )
    (tmp_path / "stage.toml").write_text('input_path = "b"')
    file_settings = load_settings(tmp_path / "base.toml", tmp_path / "stage.toml")

    run_settings = file_settings.override(
        start_date="20250201", end_date=None, country=""
    )

    assert run_settings == Settings("b", "", date(2025, 2, 1), date(2025, 6, 30), "GT")


def test_false_and_empty_tuple_overrides_are_applied():
    run_settings = DEFAULTS.override(drop_duplicates=False, duplicate_key=())
    assert (run_settings.drop_duplicates, run_settings.duplicate_key) == (False, ())


@pytest.mark.parametrize("spelling", ["2024-02-29", "20240229", date(2024, 2, 29)])
def test_accepts_supported_date_formats(spelling):
    assert Settings(start_date=spelling).start_date == date(2024, 2, 29)


@pytest.mark.parametrize(
    "values",
    [
        {"start_date": "01/01/2025"},
        {"start_date": "2025-W01-1"},
        {"start_date": "20250229"},
        {"start_date": "20250101\n"},
        {"start_date": "2026-01-01"},
        {"bonus_types": ["ZPRE"]},
        {"routine_types": "ZPRE"},
        {"duplicate_key": ["colour"]},
        {"drop_duplicates": "false"},
        {"country": ["GT", "SV"]},
        {"unit_factors": {}},
        {"unit_factors": ["CS"]},
        {"unit_factors": {"CS": 0}},
        {"unit_factors": {"CS": 20, "ST": 2}},
        {"column_names": {"quantity": "amount"}},
        {"column_names": {"route_id": "Transport_ID"}},
        {"column_names": {"process_date": "day"}},
        {"column_names": {"route_id": "route.id"}},
    ],
    ids=str,
)
def test_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        Settings(**values)


@pytest.mark.parametrize("text", ['contry = "GT"', "country = "])
def test_rejects_invalid_config_files(tmp_path, text):
    (tmp_path / "bad.toml").write_text(text)
    with pytest.raises(SettingsError):
        load_settings(tmp_path / "bad.toml")


def test_fingerprint_depends_on_business_rules_not_paths():
    assert Settings(input_path="elsewhere").fingerprint == DEFAULTS.fingerprint
    assert (
        Settings(unit_factors={"CS": 24, "ST": 1}).fingerprint != DEFAULTS.fingerprint
    )


def test_partitions_are_not_independent_when_duplicates_span_days():
    DEFAULTS.require_independent_slices()
    with pytest.raises(SettingsError):
        Settings(duplicate_key=["country", "material_id"]).require_independent_slices()


def test_periods_cover_date_range_without_overlap():
    assert split_into_periods(date(2024, 1, 31), date(2024, 3, 1)) == [
        Period(date(2024, 1, 31), date(2024, 1, 31)),
        Period(date(2024, 2, 1), date(2024, 2, 29)),
        Period(date(2024, 3, 1), date(2024, 3, 1)),
    ]
    assert split_into_periods(date(9999, 12, 28), date.max, days=2) == [
        Period(date(9999, 12, 28), date(9999, 12, 29)),
        Period(date(9999, 12, 30), date.max),
    ]
    with pytest.raises(SettingsError):
        split_into_periods(date.min, date.max, days=0)
