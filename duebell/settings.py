"""Per-site export configuration."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field

from duebell import defaults
from duebell.operators.loans import COURTESY_DAYS, NO_NOTICE_REASONS, OVERDUE_DAYS
from duebell.operators.patrons import BLOCKING_PENALTIES

# Strategies that control when a successful hold export sends a status email.
ALERT_STRATEGIES = ("errors_only", "always", "threshold", "daily_summary")
POLICY_SOURCES = ("recorded", "rules", "replies")
REPLY_FORMATS = ("parquet", "csv", "json")


@dataclass(frozen=True)
class AlertSettings:
    """Email alert settings for runs. ``email_strategy`` throttles success emails from the hourly hold export."""

    success_emails: str | None = None
    error_emails: str | None = None
    sender: str = defaults.SENDER_ADDRESS
    email_strategy: str = "errors_only"
    email_threshold: int | None = None
    summary_hour: int | None = None

    def __post_init__(self) -> None:
        if self.email_strategy not in ALERT_STRATEGIES:
            raise ValueError(
                f"email_strategy must be one of {', '.join(ALERT_STRATEGIES)}"
            )


@dataclass(frozen=True)
class NoticeRules:
    """Eligibility rules for a site's daily loan notices, and the penalty codes that block renewal.

    Courtesy notices look ``courtesy_days`` ahead and overdue notices ``overdue_days`` back. An overdue loan is excluded
    if its stop-fines reason is in ``no_notice_reasons``. Loans with a null reason (fines still accruing) are also
    excluded unless ``keep_null_reason`` is set.
    """

    courtesy_days: int = COURTESY_DAYS
    overdue_days: int = OVERDUE_DAYS
    blocking_penalties: Sequence[int] = BLOCKING_PENALTIES
    no_notice_reasons: Sequence[str] = NO_NOTICE_REASONS
    keep_null_reason: bool = False

    def __post_init__(self) -> None:
        if min(self.courtesy_days, self.overdue_days) < 0:
            raise ValueError("courtesy_days and overdue_days cannot be negative")
        if isinstance(self.no_notice_reasons, str):
            raise ValueError("no_notice_reasons must be a list")


@dataclass(frozen=True)
class PolicySettings:
    """Settings for how courtesy notices determine whether a loan is renewable and whether a copy can fill a hold.

    ``source`` selects the snapshot's ``recorded`` answers, its ``rules``, or the library system's ``replies`` to work
    lists. Replies are read from files in ``reply_dir`` and expire after ``valid_hours``.
    """

    source: str = "recorded"
    reply_dir: str = ""
    reply_format: str = "parquet"
    valid_hours: float = 24

    def __post_init__(self) -> None:
        if self.source not in POLICY_SOURCES:
            raise ValueError(
                f"the policy's source must be one of {', '.join(POLICY_SOURCES)}"
            )
        if self.reply_format not in REPLY_FORMATS:
            raise ValueError(f"reply_format must be one of {', '.join(REPLY_FORMATS)}")
        if self.source == "replies" and not (self.reply_dir and self.valid_hours > 0):
            raise ValueError(
                "replies need a reply_dir and a positive number of valid_hours"
            )


@dataclass(frozen=True)
class ExportSettings:
    """A site's libraries, directories and export options, validated before any job starts.

    ``state_dir`` holds the run history and log, alerts and policy answers. ``cleanup`` prunes expired
    snapshots from the archive. ``cut_dates`` truncates any string that starts with a timestamp to its date.
    """

    library_names: str = ""
    prefix: str = ""
    archive_dir: str = ""
    delivery_dir: str = ""
    state_dir: str = ""
    include_descendants: bool = True
    cleanup: bool = True
    compress: bool = False
    cut_dates: bool = True
    alerts: AlertSettings = field(default_factory=AlertSettings)
    rules: NoticeRules = field(default_factory=NoticeRules)
    policy: PolicySettings = field(default_factory=PolicySettings)

    def __post_init__(self) -> None:
        required = (
            "library_names",
            "prefix",
            "archive_dir",
            "delivery_dir",
            "state_dir",
        )
        missing = [
            name for name in required if not str(getattr(self, name) or "").strip()
        ]
        if missing:
            raise ValueError(f"missing required settings: {', '.join(missing)}")
        if not re.fullmatch(r"[^\W_][\w.-]*", self.prefix):
            raise ValueError(f"prefix {self.prefix!r} cannot begin a file name")

    @classmethod
    def under(cls, root: str | os.PathLike, **overrides) -> ExportSettings:
        """Return the sample consortium's settings, with all directories under ``root``."""
        dirs = {
            f"{name}_dir": f"{root}/{name}" for name in ("archive", "delivery", "state")
        }
        return cls(
            **{
                "library_names": defaults.LIBRARY_NAMES,
                "prefix": defaults.FILE_PREFIX,
                **dirs,
                **overrides,
            }
        )

    @classmethod
    def from_toml(cls, path: str | os.PathLike) -> ExportSettings:
        """Load a TOML file keyed by field name, with optional ``[alerts]``, ``[rules]`` and ``[policy]`` sections."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        sections = {
            "alerts": AlertSettings,
            "rules": NoticeRules,
            "policy": PolicySettings,
        }
        return cls(
            **config
            | {
                name: section_cls(**config.get(name, {}))
                for name, section_cls in sections.items()
            }
        )


@dataclass(frozen=True)
class Gateway:
    """Addresses for messages sent to the vendor's email-to-SMS gateway."""

    recipient: str = defaults.GATEWAY_ADDRESS
    sender: str = defaults.SENDER_ADDRESS
    bcc: str | None = None
