"""Pipeline settings, validated before any query starts."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import timedelta
from pathlib import Path
from typing import Any, Literal, get_args, get_origin

from hostlake.operators.batching import BatchLimits
from hostlake.operators.cursors import StartPosition
from hostlake.sources.landing import Framing


class SettingsError(ValueError):
    """Raised when the pipeline configuration is invalid."""


@dataclass(frozen=True)
class SourceSettings:
    """Per-source settings: whether it is enabled, its landing directory, and any batch limit overrides.

    ``partition_by`` partitions each ``row`` by its own hour, or each per-host batch by the hour of its ``first_row``.
    With ``resume``, the journal skips records at or before their sequence's saved cursor. A sequence with no cursor
    starts at its ``earliest`` record or after its ``latest``.

    Alternatively, ``start_at`` sets each journal sequence's start position once, on the first run, and never skips
    late records past that position. ``beginning`` reads everything, ``cursor`` starts after the saved cursor, and
    ``tail`` is like ``cursor`` but starts sequences with no cursor at their end. With either setting, the first run
    warns about saved cursors that point past the end of their sequence, and by default resets these
    ``stale_cursors``. ``drop_overlaps`` skips exactly the records that are already stored.

    ``framing`` specifies whether a journal file has one record per line (``lines``) or an arbitrary ``sequence`` of
    JSON values. With ``manifest_dir``, files are discovered from manifests instead of by listing the landing directory.
    With ``poll_seconds``, input is polled at that interval, so reaching ``max_rows`` flushes before the age limit.
    """

    enabled: bool = True
    landing_dir: str | None = None
    max_rows: int | None = None
    max_age_seconds: float | None = None
    partition_by: Literal["row", "first_row"] = "row"
    resume: StartPosition | None = None
    start_at: Literal["beginning", "cursor", "tail"] = "beginning"
    stale_cursors: Literal["reset", "keep"] = "reset"
    drop_overlaps: bool = False
    framing: Framing = "lines"
    manifest_dir: str | None = None
    poll_seconds: float | None = None

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            choices = get_args(setting.type)
            if get_origin(setting.type) is Literal and value not in choices:
                raise SettingsError(
                    f"{setting.name} must be one of {choices}, not {value!r}"
                )
            if setting.type is bool and not isinstance(value, bool):
                raise SettingsError(
                    f"{setting.name} must be true or false, not {value!r}"
                )
        if self.resume not in (None, "earliest", "latest"):
            raise SettingsError(
                f"resume must be 'earliest' or 'latest', not {self.resume!r}"
            )
        if self.resume and (self.start_at != "beginning" or self.drop_overlaps):
            raise SettingsError("set either resume, or start_at and drop_overlaps")
        if self.max_rows is not None:
            _require_positive("max_rows", self.max_rows, int)
        for name in ("max_age_seconds", "poll_seconds"):
            if getattr(self, name) is not None:
                _require_positive(name, getattr(self, name), int, float)

    @property
    def uses_cursors(self) -> bool:
        """Whether saved cursors determine which records are ingested."""
        return bool(self.resume) or self.start_at != "beginning"

    def limits(self, defaults: BatchLimits) -> BatchLimits:
        """Return ``defaults`` with this source's overrides applied."""
        max_age = (
            timedelta(seconds=self.max_age_seconds)
            if self.max_age_seconds
            else defaults.max_age
        )
        return BatchLimits(self.max_rows or defaults.max_rows, max_age)


@dataclass(frozen=True)
class Settings:
    """Table and checkpoint locations, the retry policy, and per-source settings keyed by name.

    ``attempts`` limits consecutive failures per source. It defaults to unlimited in follow mode and three when
    draining. The restart backoff doubles from ``first_pause_seconds`` up to ``longest_pause_seconds``.
    """

    data_dir: str = ""
    state_dir: str = ""
    attempts: int | None = None
    sources: Mapping[str, SourceSettings] = field(default_factory=dict)
    first_pause_seconds: float = 1
    longest_pause_seconds: float = 30

    def __post_init__(self) -> None:
        for name, path in (("data_dir", self.data_dir), ("state_dir", self.state_dir)):
            if not (isinstance(path, str) and path.strip()):
                raise SettingsError(f"{name} must name a folder")
        if self.attempts is not None:
            _require_positive("attempts", self.attempts, int)
        _require_positive("first_pause_seconds", self.first_pause_seconds, int, float)
        _require_positive(
            "longest_pause_seconds", self.longest_pause_seconds, int, float
        )

    def of(self, source: str) -> SourceSettings:
        """Return the settings for ``source``, or the defaults if it has none."""
        return self.sources.get(source, SourceSettings())

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a mapping. Unknown keys are rejected, since they are most likely typos."""
        entries = config.get("sources", {})
        if not (
            isinstance(entries, Mapping)
            and all(isinstance(entry, Mapping) for entry in entries.values())
        ):
            raise SettingsError(
                "sources must hold one table of settings per source name"
            )
        sources = {
            name: SourceSettings(**_known(SourceSettings, entry))
            for name, entry in entries.items()
        }
        return cls(**{**_known(cls, config), "sources": sources})

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
        return cls.from_mapping(config)


def _known(settings_cls: type, config: Mapping[str, Any]) -> Mapping[str, Any]:
    if unknown_keys := config.keys() - {
        setting.name for setting in fields(settings_cls)
    }:
        raise SettingsError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    return config


def _require_positive(name: str, value: Any, *allowed_types: type) -> None:
    if type(value) not in allowed_types or not value > 0:
        raise SettingsError(f"{name} must be a positive number, not {value!r}")
