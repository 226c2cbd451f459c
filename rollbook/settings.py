"""Deployment-specific configuration."""

from __future__ import annotations

import os
import tomllib
from datetime import UTC, date, datetime, time
from importlib.resources import files
from pathlib import Path

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.rollbook."
SETTINGS_FILE_ENV_VAR = "ROLLBOOK_SETTINGS"

_PARSERS = {
    "date": date.fromisoformat,
    "int": int,
    "str": str,
    "list[str]": lambda text: text.split(","),
}


class Settings:
    """Settings for a single run, documented in ``defaults.toml``. Accessing an unset value raises ``ValueError``."""

    run_date: date
    custodian_org: str
    contact_key: str
    contact_salt: str
    template_base_url: str
    certificate_base_url: str
    local_zone: str
    profile_source: str
    assessment_content_types: list[str]
    assessment_object_types: list[str]
    assessment_categories: list[str]
    attempt_detail_type: str
    max_failures: int
    batches_per_request: int
    batches_per_channel: int
    bytes_per_channel: int
    message_bytes: int
    rows_per_file: int
    files_per_portion: int

    def __init__(self, **values: object):
        if unknown := values.keys() - Settings.__annotations__.keys():
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown))}")
        vars(self).update(values)

    def __getattr__(self, name: str) -> object:
        if name in Settings.__annotations__:
            raise ValueError(
                f"This job needs {name}: set {CONF_PREFIX}{name}, or put it into the file ${SETTINGS_FILE_ENV_VAR}."
            )
        raise AttributeError(name)

    @classmethod
    def load(cls, spark: SparkSession, **overrides: object) -> Settings:
        """Load and merge settings from all sources.

        Precedence, lowest to highest: defaults, the ``$ROLLBOOK_SETTINGS`` file, ``spark.rollbook.*``, ``overrides``.
        """
        values = tomllib.loads(
            files(__package__).joinpath("defaults.toml").read_text(encoding="utf-8")
        )
        if path := os.environ.get(SETTINGS_FILE_ENV_VAR):
            values |= tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for name, type_name in cls.__annotations__.items():
            if (conf_value := spark.conf.get(CONF_PREFIX + name, None)) is not None:
                values[name] = _PARSERS[type_name](conf_value)
        return cls(
            **values
            | {name: value for name, value in overrides.items() if value is not None}
        )

    @property
    def run_time(self) -> datetime:
        """Midnight UTC on the run date. Jobs use it as the row timestamp so that reruns are deterministic."""
        return datetime.combine(self.run_date, time.min, UTC)

    @property
    def run_millis(self) -> int:
        return int(self.run_time.timestamp()) * 1000

    @property
    def run_stamp(self) -> str:
        """The run date formatted for file names."""
        return f"{self.run_date:%Y%m%d}"
