"""Job configuration for input, filtering, unit conversion and output.

Settings are layered: the defaults below, then any number of TOML files, then the non-empty run
arguments. The result is validated, so an invalid setting fails before any data is read.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date
from hashlib import sha256
from pathlib import Path

from haulbook.functions.text import snake_case_name
from haulbook.schema import (
    BUSINESS_KEY,
    FOLDER_LEVELS,
    LINE_COLUMNS,
    LOAD,
    SLICE,
    TOTALS_SCHEMA,
    names_in_files,
)

DATE_ARGUMENT_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}"

_SCALAR_SETTINGS = {
    str: ("input_path", "output_path", "country", "base_unit", "material_pattern"),
    bool: ("drop_duplicates", "check_headers", "read_by_name"),
    Mapping: ("unit_factors", "column_names", "input_aliases"),
}


class SettingsError(ValueError):
    """Raised when a setting is malformed or conflicts with another."""


def parse_date_argument(value: date | str) -> date:
    """Parse a date in yyyy-MM-dd or yyyyMMdd format."""
    text = str(value)
    if not re.fullmatch(DATE_ARGUMENT_PATTERN, text):
        raise SettingsError(f"{text!r} is not spelled yyyy-MM-dd or yyyyMMdd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise SettingsError(f"{text!r} is not a calendar day") from error


@dataclass(frozen=True)
class Settings:
    """Configuration for the delivery job.

    Attributes:
        input_path: CSV file or directory to read.
        output_path: Output directory for the published slices.
        start_date: First day of the run, inclusive.
        end_date: Last day of the run, inclusive.
        country: Country to process, or empty for all countries.
        base_unit: Unit of measure for the totals.
        unit_factors: Conversion factor from each accepted unit to the base unit. Other units are
            invalid. Deduplication prefers the unit listed first.
        routine_types: Delivery types that count as sales.
        bonus_types: Delivery types that count as free goods.
        required_columns: Columns that must not be null.
        material_pattern: Regular expression that a material ID must fully match.
        drop_duplicates: Whether to deduplicate lines.
        duplicate_key: Columns to deduplicate on, or empty for all columns.
        column_names: Column name overrides for the published files.
        check_headers: Whether to fail the run if a file has unexpected column names or order.
        read_by_name: Whether to resolve columns by header name instead of position. If enabled,
            files with missing or duplicate columns are reported and skipped.
        input_aliases: snake_case aliases for the input columns, in both headers and tables.
    """

    input_path: str = ""
    output_path: str = ""
    start_date: date = date(2025, 1, 1)
    end_date: date = date(2025, 12, 31)
    country: str = ""
    base_unit: str = "ST"
    unit_factors: Mapping[str, int] = field(default_factory=lambda: {"CS": 20, "ST": 1})
    routine_types: tuple[str, ...] = ("ZPRE", "ZVE1")
    bonus_types: tuple[str, ...] = ("Z04", "Z05")
    required_columns: tuple[str, ...] = (*LOAD, "material_id", "quantity")
    material_pattern: str = "[A-Z]{2}[0-9]{6}"
    drop_duplicates: bool = True
    duplicate_key: tuple[str, ...] = BUSINESS_KEY
    column_names: Mapping[str, str] = field(default_factory=dict)
    check_headers: bool = False
    read_by_name: bool = False
    input_aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("start_date", "end_date"):
            object.__setattr__(self, name, parse_date_argument(getattr(self, name)))
        for name in (
            "routine_types",
            "bonus_types",
            "required_columns",
            "duplicate_key",
        ):
            values = getattr(self, name)
            if not isinstance(values, (list, tuple)):
                raise SettingsError(f"{name} must be a list, not {values!r}")
            object.__setattr__(self, name, tuple(dict.fromkeys(values)))
        for expected_type, names in _SCALAR_SETTINGS.items():
            for name in names:
                if not isinstance(value := getattr(self, name), expected_type):
                    raise SettingsError(
                        f"{name} must be a {expected_type.__name__}, not {value!r}"
                    )
        self._validate()
        self._validate_column_names()

    def _validate(self) -> None:
        if self.start_date > self.end_date:
            raise SettingsError(f"start {self.start_date} is after end {self.end_date}")
        if overlapping_types := set(self.routine_types) & set(self.bonus_types):
            raise SettingsError(
                f"types {sorted(overlapping_types)} are both routine and bonus"
            )
        referenced = {
            *self.required_columns,
            *self.duplicate_key,
            *self.input_aliases.values(),
        }
        if unknown := referenced - set(LINE_COLUMNS):
            raise SettingsError(f"unknown columns {sorted(unknown)}")
        if any(alias != snake_case_name(alias) for alias in self.input_aliases):
            raise SettingsError("input_aliases must be spelled in snake_case")
        factors = self.unit_factors.values()
        if not factors or not all(
            isinstance(factor, int) and factor > 0 for factor in factors
        ):
            raise SettingsError(
                "unit_factors must map at least one unit to a positive integer"
            )
        if self.unit_factors.get(self.base_unit, 1) != 1:
            raise SettingsError(f"the base unit {self.base_unit} must have factor 1")

    def _validate_column_names(self) -> None:
        if unknown := set(self.column_names) - set(TOTALS_SCHEMA.names):
            raise SettingsError(
                f"column_names lists unpublished columns {sorted(unknown)}"
            )
        names = [*names_in_files(self.column_names).values(), *FOLDER_LEVELS]
        if not all(isinstance(name, str) and name.isidentifier() for name in names):
            raise SettingsError(
                "column_names may use only letters, digits and underscores"
            )
        if len({name.lower() for name in names}) < len(names):
            raise SettingsError(
                f"column_names must differ from each other and {FOLDER_LEVELS}"
            )

    @property
    def counted_types(self) -> tuple[str, ...]:
        """The delivery types included in the totals."""
        return self.routine_types + self.bonus_types

    @property
    def fingerprint(self) -> str:
        """A short hash of all settings except the input and output paths."""
        return sha256(
            repr(replace(self, input_path="", output_path="")).encode()
        ).hexdigest()[:16]

    def override(self, **arguments: object) -> Settings:
        """Return a copy with the run arguments applied, ignoring None and empty strings."""
        overrides = {
            name: value for name, value in arguments.items() if value not in (None, "")
        }
        return replace(self, **overrides)

    def require_paths(self) -> None:
        """Raise SettingsError unless both paths are set."""
        if not (self.input_path and self.output_path):
            raise SettingsError("a run needs an input path and an output path")

    def duplicates_agree_in(self, *columns: str) -> bool:
        """Return whether duplicate lines are guaranteed to have equal values in `columns`."""
        dedupes_by_key = self.drop_duplicates and self.duplicate_key
        return not dedupes_by_key or set(columns) <= set(self.duplicate_key)

    def require_independent_slices(self) -> None:
        """Raise SettingsError unless each slice's totals depend only on its own lines."""
        if "country" not in self.required_columns or not self.duplicates_agree_in(
            *SLICE
        ):
            raise SettingsError(
                "to refresh single slices, the country must be a required column "
                "and the duplicate key must include country and process_date"
            )


DEFAULTS = Settings()
# For jobs that process the full history unless given a date range.
ALL_DATES = Settings(start_date=date.min, end_date=date.max)


def load_settings(*paths: str | Path, base: Settings = DEFAULTS) -> Settings:
    """Load TOML files on top of `base`. Keys in later files override earlier values."""
    overrides: dict[str, object] = {}
    for path in paths:
        try:
            overrides |= tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
    if unknown := set(overrides) - {setting.name for setting in fields(Settings)}:
        raise SettingsError(f"unknown settings {sorted(unknown)}")
    return replace(base, **overrides)
