"""Business rules for the reports: settings that analysts can change without modifying job code.

A ``rules.json`` file alongside the input tables overrides the defaults. Its keys are the fields of :class:`Rules`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

Patches = Mapping[str, Mapping[str, str]]

# Unconditional overrides for subscribers whose extracts have missing or incorrect attributes.
ECOMMERCE_PATCHES = {
    "f00d0001": {"partner": "Patch One"},
    "f00d0002": {"partner": "Patch Two"},
    "f00d0003": {"partner": "Patch Three"},
}
CAMPAIGN_PATCHES = {
    "f00d0004": {
        "partner": "Patch Four",
        "registered_country": "Taiwan",
        "registered_url": "https://patchfour.example/",
    },
}

# Maps country names in campaign extracts to the canonical names in the geography lookup.
COUNTRY_ALIASES = {
    "Russia": "Russian Federation",
    "Korea, South": "Korea South",
    "South Korea": "Korea South",
}

# Placeholder for attributes missing from a lookup, so that lookup misses stay visible in dashboards.
UNMAPPED = "Unmapped"

# Settings that change often and never affect months that are already stored.
_LOAD_TIME_SETTINGS = {
    "ecommerce_patches",
    "campaign_patches",
    "audit_threshold",
    "old_files",
    "old_files_end",
    "file_names",
}


@dataclass(frozen=True)
class Rules:
    """Settings shared by all reports. All string comparisons are case- and whitespace-sensitive."""

    ecommerce_patches: Patches = field(default_factory=ECOMMERCE_PATCHES.copy)
    campaign_patches: Patches = field(default_factory=CAMPAIGN_PATCHES.copy)
    country_aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)

    # A row without a partner name is audited if its traffic is strictly above this threshold.
    audit_threshold: int = 1000

    # Names and prefixes of internal accounts. Which ones are excluded varies by report.
    internal_prefix: str = "1W"
    company_prefix: str = "1Works"
    sandbox_prefix: str = "Dev Sandbox"
    sandbox_partner: str = "Dev Sandbox // DEV"

    # Programs whose name contains this marker are excluded from reporting.
    flagged_program: str = "PLEASE_CHECK"

    review_countries: Sequence[str] = ("USA", "Canada")
    topic_namespace: str = "node:ms:"
    campaign_sponsor: str = "Quorvex"

    # Overrides for the legacy history files that reports declare, keyed by history name. Null means no legacy file.
    old_files: Mapping[str, str | None] = field(default_factory=dict)

    # Last period in the legacy history files, if they overlap the feeds. Overlapping months are not loaded again.
    old_files_end: int | None = None

    # Maps delivered file names to the names the reports expect. Applied during ingestion.
    file_names: Mapping[str, str] = field(default_factory=dict)

    # Reproduce the incorrect calendar and topic values of legacy runs; see monthbook.functions.legacy.
    legacy: bool = False

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object. Missing keys keep their defaults; unknown keys raise an error."""
        return cls(**json.loads(text))

    def fingerprint(self) -> str:
        """Return a short hash of the rules that can affect how stored rows are presented."""
        rules = {
            name: value
            for name, value in asdict(self).items()
            if name not in _LOAD_TIME_SETTINGS
        }
        return hashlib.sha256(json.dumps(rules, sort_keys=True).encode()).hexdigest()[
            :16
        ]
