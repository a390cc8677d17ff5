"""Per-installation settings: accounts, tag keys, deployments and email subjects."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Self


@dataclass(frozen=True)
class Settings:
    """Identifiers that the reports match on. Entries in both mappings are tried in order."""

    storage_accounts: Sequence[str] = ("A", "B", "C")
    public_accounts: Sequence[str] = ("G", "A", "B")
    gov_accounts: Sequence[str] = ("G",)
    separate_accounts: Sequence[str] = ("P1", "P2")
    gov_regions: Sequence[str] = ("us-gov-west-1",)

    service_tag: str = "service"
    storage_tag_value: str = "storage"
    charge_tag: str = "charge_to"

    public_deployments: Sequence[str] = ("us0", "ap1")
    gov_deployments: Sequence[str] = ("gov",)

    report_phrases: Mapping[str, str] = field(
        default_factory=lambda: {
            "ap1": "AP1 Main Weekly Report",
            "gov": "GovCloud Weekly Report",
            "us0": "Main Weekly Report",
        }
    )
    deployment_markers: Mapping[str, str] = field(
        default_factory=lambda: {"ap1": "AP1", "gov": "GovCloud"}
    )
    default_deployment: str = "us0"

    @property
    def deployments(self) -> tuple[str, ...]:
        """All deployments that send usage files."""
        return (*self.public_deployments, *self.gov_deployments)

    @property
    def shards(self) -> Sequence[str]:
        """Database shards, one per public deployment."""
        return self.public_deployments

    @property
    def scopes(self) -> dict[str, Sequence[str]]:
        """Mapping from each reporting scope to its deployments."""
        return {"public": self.public_deployments, "gov": self.gov_deployments}

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load settings from a TOML file, using defaults for missing keys."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        unknown_keys = overrides.keys() - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        defaults = cls()
        for name, value in overrides.items():
            default = getattr(defaults, name)
            expected_type = list if isinstance(default, tuple) else type(default)
            if not isinstance(value, expected_type):
                raise ValueError(
                    f"setting {name} in {path} must be a {expected_type.__name__}"
                )
        return cls(**overrides)


DEFAULTS = Settings()
