"""Configuration shared by all jobs: layer paths, cleaning rules and data quality suites."""

import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path
from typing import Any

from tillhouse.errors import ConfigError
from tillhouse.schema import HEADER_NAMES, LINE_KEY, REQUIRED_COLUMNS, lake_name

COMPARISONS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}

# Each layer's default directory under the lake root.
LAYER_FOLDERS = {
    "raw": "raw",
    "bronze": "bronze",
    "silver": "silver",
    "quarantine": "quarantine",
    "quality": "quality_reports",
    "gold": "gold",
    "history": "history",
    "reports": "reports",
}
MART_NAMES = ("daily_revenue", "top_products", "country_performance", "customer_rfm")
BUNDLED_SUITES = Path(__file__).with_name("suites")

RunDate = date | str


def parse_run_date(value: RunDate | None) -> date:
    """Parse a run date from a date or a ``yyyy-MM-dd`` string; ``None`` defaults to today."""
    if value is None:
        return date.today()
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        raise ConfigError(f"run date must be written yyyy-MM-dd, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ConfigError(f"run date {value!r} is not a calendar day") from error


def has_scheme(path: Path | str) -> bool:
    """Return whether a path has a URI scheme, as in ``s3a://bucket/suites``."""
    return re.match(r"[a-z][a-z0-9+.-]+:/", str(path)) is not None


@dataclass(frozen=True)
class Constraint:
    """A numeric constraint, ``column op threshold``, that every silver row must satisfy."""

    column: str
    op: str
    threshold: float

    def __post_init__(self):
        if self.op not in COMPARISONS:
            raise ConfigError(
                f"unknown operator {self.op!r}; use one of {list(COMPARISONS)}"
            )
        if isinstance(self.threshold, bool) or not isinstance(
            self.threshold, int | float
        ):
            raise ConfigError(f"the threshold on {self.column!r} must be a number")


@dataclass(frozen=True)
class CleaningRules:
    """Filtering and deduplication rules for silver. An empty tuple disables that stage."""

    required: tuple[str, ...] = REQUIRED_COLUMNS
    constraints: tuple[Constraint, ...] = (
        Constraint("quantity", "gt", 0),
        Constraint("unit_price", "gte", 0),
    )
    dedup_keys: tuple[str, ...] = LINE_KEY


@dataclass(frozen=True)
class LakeConfig:
    """Settings for one dataset in a data lake. Each is documented in ``config/example.yml``."""

    root: str
    dataset: str = "sales"
    base_paths: Mapping[str, str] = field(default_factory=dict)
    dataset_names: Mapping[str, str] = field(default_factory=dict)
    raw_path: str | None = None
    header: tuple[str, ...] = tuple(HEADER_NAMES)
    line_separator: str | None = None
    inferred_columns: tuple[str, ...] = ("invoice_date",)
    rules: CleaningRules = CleaningRules()
    customer_id_as_text: bool = False
    suite_dir: str = str(BUNDLED_SUITES)
    suite_name: str = "silver"
    mart_suites: Mapping[str, str] = field(default_factory=dict)
    ranked_files: int = 1
    parallel_runs: int = 8
    store_header_names: bool = False

    def __post_init__(self):
        if not self.root:
            raise ConfigError("the lake root is not set")
        _reject_unknown_names(
            [*self.base_paths, *self.dataset_names], LAYER_FOLDERS, "layer"
        )
        _reject_unknown_names(
            self.inferred_columns,
            _normalize_column_names(self.header),
            "column to infer",
        )
        _reject_unknown_names(self.mart_suites, MART_NAMES, "mart")
        if min(self.ranked_files, self.parallel_runs) < 1:
            raise ConfigError("ranked_files and parallel_runs must be at least 1")

    @property
    def stored_names(self) -> dict[str, str]:
        """Map lake column names to the names stored in bronze, silver and gold, if overridden."""
        return {
            name: header
            for header, name in HEADER_NAMES.items()
            if self.store_header_names
        }

    def dataset_name(self, layer: str) -> str:
        return self.dataset_names.get(layer, self.dataset)

    def layer_path(self, layer: str) -> str:
        base_path = self.base_paths.get(layer, LAYER_FOLDERS[layer])
        return f"{self.root.rstrip('/')}/{base_path}/{self.dataset_name(layer)}"

    def run_path(self, layer: str, run_date: date) -> str:
        """Return a layer's partition directory for a run date."""
        return f"{self.layer_path(layer)}/{get_run_date_column(layer)}={run_date.isoformat()}"

    def delivery_path(self, run_date: date) -> str:
        """Return the CSV file, directory or glob that the bronze job reads for a run date."""
        if self.raw_path is None:
            return self.run_path("raw", run_date)
        return self.raw_path.replace("{run_date}", run_date.isoformat())

    def mart_path(self, mart: str, run_date: date) -> str:
        return f"{self.run_path('gold', run_date)}/{mart}"

    def mart_suite(self, mart: str) -> str:
        return self.mart_suites.get(mart, f"gold_{mart}")

    def report_path(self, run_date: date, name: str = "validation") -> str:
        return f"{self.run_path('quality', run_date)}/{name}.json"

    def suite_path(self, suite_name: str) -> Path | str:
        if has_scheme(self.suite_dir):
            return f"{self.suite_dir.rstrip('/')}/{suite_name}.json"
        return Path(self.suite_dir) / f"{suite_name}.json"

    @classmethod
    def from_file(cls, path: str | Path) -> "LakeConfig":
        """Load a YAML or JSON file. A relative ``suite_dir`` is resolved against its directory."""
        import yaml

        path = Path(path)
        try:
            settings = yaml.safe_load(path.read_text(encoding="utf-8"))
        except (OSError, yaml.YAMLError) as error:
            raise ConfigError(f"cannot read configuration {path}: {error}") from error
        return cls.from_dict(settings, path.parent)

    @classmethod
    def from_dict(
        cls, settings: Mapping[str, Any], base_dir: Path = Path()
    ) -> "LakeConfig":
        """Build a configuration from nested settings. Unknown keys raise ``ConfigError``."""
        top_level = _parse_section(
            settings,
            "configuration",
            (*_TOP_LEVEL_KEYS, *LAYER_FOLDERS, "project", "minio"),
        )
        values = {key: top_level[key] for key in _TOP_LEVEL_KEYS if key in top_level}
        values.update(
            root=top_level.get("root") or _resolve_bucket_root(top_level),
            base_paths={},
            dataset_names={},
        )
        for layer in LAYER_FOLDERS:
            layer_keys = _LAYER_KEYS.get(layer, ())
            section = _parse_section(
                top_level.get(layer), layer, ("base_path", "dataset_name", *layer_keys)
            )
            if "base_path" in section:
                values["base_paths"][layer] = section.pop("base_path")
            if "dataset_name" in section:
                values["dataset_names"][layer] = section.pop("dataset_name")
            values.update(section)
        _normalize_suite_names(values)
        values["rules"] = _parse_cleaning_rules(
            values.get("rules"), values.pop("dedup_keys", LINE_KEY)
        )
        if "header" in values:
            values["header"] = _listed(values["header"])
        if "inferred_columns" in values:
            values["inferred_columns"] = _normalize_column_names(
                values["inferred_columns"]
            )
        if "suite_dir" in values and not has_scheme(values["suite_dir"]):
            values["suite_dir"] = str(base_dir / values["suite_dir"])
        return cls(**values)


_TOP_LEVEL_KEYS = ("root", "dataset", "parallel_runs", "store_header_names")
_MART_SUITE_KEYS = {f"gold_{mart}_suite_name": mart for mart in MART_NAMES}
_LAYER_KEYS = {
    "raw": ("raw_path", "header", "line_separator"),
    "bronze": ("inferred_columns",),
    "silver": ("rules", "dedup_keys", "customer_id_as_text"),
    "quality": (
        "suite_dir",
        "suite_name",
        "silver_suite_name",
        "mart_suites",
        *_MART_SUITE_KEYS,
    ),
    "gold": ("ranked_files",),
}


def get_run_date_column(layer: str) -> str:
    """Return the name of a layer's run date partition column."""
    return "ds" if layer in ("gold", "reports") else "ingest_date"


def _resolve_bucket_root(settings: Mapping[str, Any]) -> str | None:
    """Return the bucket URI as the lake root. The endpoint and credentials must be set in Spark."""
    minio_settings = _parse_section(
        settings.get("minio"),
        "minio",
        ("bucket", "endpoint", "access_key", "secret_key"),
    )
    return f"s3a://{minio_settings['bucket']}" if minio_settings.get("bucket") else None


def _normalize_suite_names(values: dict[str, Any]) -> None:
    """Merge the ``*_suite_name`` keys into ``suite_name`` and ``mart_suites`` in place."""
    if "silver_suite_name" in values:
        values.setdefault("suite_name", values.pop("silver_suite_name"))
    if mart_suites := {
        mart: values.pop(key) for key, mart in _MART_SUITE_KEYS.items() if key in values
    }:
        values["mart_suites"] = mart_suites | _parse_section(
            values.get("mart_suites"), "mart_suites"
        )


def _parse_cleaning_rules(
    settings: Mapping[str, Any] | None, dedup_keys: list[str] | None
) -> CleaningRules:
    settings = _parse_section(
        settings, "silver.rules", ("drop_if_null", "numeric_constraints")
    )
    constraints = CleaningRules.constraints
    if "numeric_constraints" in settings:
        constraints = tuple(
            Constraint(lake_name(column), op, threshold)
            for column, bounds in _parse_section(
                settings["numeric_constraints"], "constraints"
            ).items()
            for op, threshold in _parse_section(
                bounds, f"constraints on {column}"
            ).items()
        )
    required = _normalize_column_names(settings.get("drop_if_null", REQUIRED_COLUMNS))
    return CleaningRules(required, constraints, _normalize_column_names(dedup_keys))


def _normalize_column_names(names: list[str] | None) -> tuple[str, ...]:
    return tuple(map(lake_name, _listed(names)))


def _listed(names: list[str] | None) -> tuple[str, ...]:
    if not isinstance(names, list | tuple | None):
        raise ConfigError(f"expected a list of column names, got {names!r}")
    return tuple(names or ())


def _parse_section(
    settings: Any, name: str, allowed_keys: tuple[str, ...] | None = None
) -> dict[str, Any]:
    if not isinstance(settings, Mapping | None):
        raise ConfigError(f"{name} must be a mapping, got {settings!r}")
    if allowed_keys is not None:
        _reject_unknown_names(settings or (), allowed_keys, f"key in {name}")
    return dict(settings or {})


def _reject_unknown_names(names, allowed_names, label: str) -> None:
    for name in names:
        if name not in allowed_names:
            raise ConfigError(
                f"unknown {label}: {name!r}; use one of {list(allowed_names)}"
            )
