"""Per-site configuration."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Site:
    """Configuration for the site whose logs are processed.

    Attributes:
        origin: Scheme and host without a trailing slash; the prefix of internal referrers.
        log_name: Name of the active log file, and the prefix of rotated log file names.
        owner_agent: User agent of the owner's browser, whose requests are not counted as visits.
        hidden_prefix: Path prefix excluded from human traffic reports.
        asset_paths: Paths of static assets that cannot be identified by their extension.
        ignored_referrers: Prefixes of referrers that do not count as external links.
        search_referrers: Prefixes of search-engine referrers, which carry a ``q=`` term.
    """

    origin: str = "http://localhost"
    log_name: str = "access_ssl_log"
    owner_agent: str | None = None
    hidden_prefix: str | None = None
    asset_paths: tuple[str, ...] = ()
    ignored_referrers: tuple[str, ...] = ()
    search_referrers: tuple[str, ...] = ()

    @classmethod
    def from_toml(cls, text: str) -> Site:
        """Parse the configuration from a TOML document whose keys are the attribute names."""
        settings = tomllib.loads(text)
        if unknown_keys := set(settings) - {field.name for field in fields(cls)}:
            raise ValueError(
                f"unknown site settings: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )
