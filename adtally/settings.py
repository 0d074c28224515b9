"""Run settings: the fixed business rules of the reports, in one place.

Library code never reads the wall clock; the report date and refresh time
are passed in, so a rebuild is reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Allowed funder labels: parties and referendum stances.
PARTIES = ("conservative", "labour", "libdem", "green", "brexit", "snp", "plaid")
STANCES = ("leave", "remain", "neutral")

# Canonical public address of an ad, followed by its numeric id.
SNAPSHOT_URL_PREFIX = "https://adarchive.example/library/?id="


@dataclass(frozen=True)
class Settings:
    """Business rules of the daily reports."""

    base_currency: str = "GBP"
    # Reported days are strictly after this date.
    cutoff: dt.date = dt.date(2019, 8, 24)
    # A funder is large when its summed upper spend is strictly above this.
    large_funder_min_spend: int = 10_000
    # Second threshold used to flag big funders that still lack a label.
    unlabelled_min_spend: int = 100_000
    # A creative is kept in top_ads when its day's mid spend is above this.
    creative_min_mid: float = 100.0
    # Report date: running ads are counted up to and including it.
    as_of: dt.date = dt.date(2019, 12, 6)
    # Largest number of data rows in one exported CSV part.
    export_part_rows: int = 10_000
    # Daily rates (one row per currency and day) are broadcast to the ad-days
    # when there are at most this many; beyond it only foreign ad-days are
    # shuffled to meet them.
    rate_broadcast_max_rows: int = 2_000_000
    # The large-funder dimension (one row per large funder and label row) is
    # broadcast to ads when it has at most this many rows; beyond it named and
    # anonymous ads are routed separately so the NULL funder is never shuffled.
    funder_broadcast_max_rows: int = 1_000_000

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()
