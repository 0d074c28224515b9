"""Load fetched exchange-rate payloads into the stored daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtally.operators.rates import upsert_rates
from adtally.sources.rates import read_rates


def load_exchange_rates(fetches: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rates upserted with every fetched value; the freshest payload wins per currency and day."""
    return upsert_rates(stored, read_rates(fetches))
