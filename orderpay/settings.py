"""Settings of the report job: input and output paths, year and outcome flags.

Settings are read from a YAML (or JSON) file and checked in full before the
job touches any data, so a typo fails in seconds instead of after a scan.

    paths:
      orders: landing/orders/        # delivered CSV order files
      payments: landing/payments/    # delivered JSON Lines payment files
      output: reports/declined/      # Parquet report, replaced on each run
      rejected: reports/rejected/    # optional: names of rejected order files, replaced too;
                                     # by default beside the output
    filters:
      year: 2025                     # calendar year of order creation, UTC
      approved: false                # payment status to keep
      fraud: false                   # fraud verdict to keep
    app_name: declined-legitimate-report   # optional
    formats:                       # optional, shown with the defaults
      orders: {sep: ";", header: true}
      payments:
        field_names: {}            # our field -> file key, e.g. order_id: id_pedido
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any


class SettingsError(ValueError):
    """The settings are missing, unreadable or incomplete."""


@dataclass(frozen=True)
class ReportSettings:
    orders_path: str
    payments_path: str
    output_path: str
    year: int
    approved: bool = False
    fraud: bool = False
    app_name: str = "declined-legitimate-report"
    orders_sep: str = ";"
    orders_header: bool = True
    payment_keys: Mapping[str, str] = field(default_factory=dict)
    rejected_path: str = ""

    def __post_init__(self) -> None:
        if not self.rejected_path:
            beside = self.output_path.rstrip("/") + "-rejected-order-files"
            object.__setattr__(self, "rejected_path", beside)

    @classmethod
    def from_mapping(cls, raw: Any) -> ReportSettings:
        """Build settings from a parsed document, checking every field."""
        if not isinstance(raw, Mapping):
            raise SettingsError("settings must be a mapping with 'paths' and 'filters'")
        paths = _section(raw, "paths")
        filters = _section(raw, "filters")
        app_name = raw.get("app_name", cls.app_name)
        if not isinstance(app_name, str) or not app_name:
            raise SettingsError("'app_name' must be a non-empty string")
        formats = raw.get("formats") or {}
        if not isinstance(formats, Mapping):
            raise SettingsError("'formats' must be a mapping")
        orders_format = formats.get("orders") or {}
        payments_format = formats.get("payments") or {}
        if not isinstance(orders_format, Mapping) or not isinstance(payments_format, Mapping):
            raise SettingsError("'formats.orders' and 'formats.payments' must be mappings")
        sep = orders_format.get("sep", ";")
        if not isinstance(sep, str) or len(sep) != 1:
            raise SettingsError("'formats.orders.sep' must be one character")
        header = orders_format.get("header", True)
        if not isinstance(header, bool):
            raise SettingsError("'formats.orders.header' must be true or false")
        keys = payments_format.get("field_names") or {}
        if not isinstance(keys, Mapping) or not all(
            isinstance(k, str) and isinstance(v, str) and v for k, v in keys.items()
        ):
            raise SettingsError("'formats.payments.field_names' must map field names to keys")
        return cls(
            orders_path=_text(paths, "paths", "orders"),
            payments_path=_text(paths, "paths", "payments"),
            output_path=_text(paths, "paths", "output"),
            year=_year(filters),
            approved=_flag(filters, "approved"),
            fraud=_flag(filters, "fraud"),
            app_name=app_name,
            orders_sep=sep,
            orders_header=header,
            payment_keys=dict(keys),
            rejected_path=_text(paths, "paths", "rejected") if "rejected" in paths else "",
        )


def load_settings(path: str | Path) -> ReportSettings:
    """Read and check a settings file (``.json``; anything else is YAML)."""
    path = Path(path)
    try:
        text = path.read_text(encoding="utf-8")
    except OSError as exc:
        raise SettingsError(f"cannot read settings file {path}: {exc}") from exc
    try:
        if path.suffix.lower() == ".json":
            raw = json.loads(text)
        else:
            import yaml

            raw = yaml.safe_load(text)
    except Exception as exc:
        raise SettingsError(f"cannot parse settings file {path}: {exc}") from exc
    return ReportSettings.from_mapping(raw)


def _section(raw: Mapping, name: str) -> Mapping:
    section = raw.get(name)
    if not isinstance(section, Mapping):
        raise SettingsError(f"settings need a '{name}' section")
    return section


def _text(section: Mapping, section_name: str, key: str) -> str:
    value = section.get(key)
    if not isinstance(value, str) or not value.strip():
        raise SettingsError(f"'{section_name}.{key}' must be a non-empty path")
    return value


def _year(filters: Mapping) -> int:
    value = filters.get("year")
    if isinstance(value, bool) or not isinstance(value, int) or not 1 <= value <= 9998:
        raise SettingsError("'filters.year' must be an integer year")
    return value


def _flag(filters: Mapping, key: str) -> bool:
    value = filters.get(key)
    if not isinstance(value, bool):
        raise SettingsError(f"'filters.{key}' must be true or false")
    return value
