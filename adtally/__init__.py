"""adtally: a Spark-native engine for political advertising archives.

It flattens polled ad records, keeps each ad's current version across repeated
polls, spreads lifetime spend and impression ranges over delivery days,
converts spend at each day's exchange rate, attaches funder labels and rolls
the result up by day, funder, creative and audience.

Every operator is a function from DataFrames to a DataFrame; reading and
writing happen at the edges (``adtally.sources``) and whole jobs live in
``adtally.plans`` and ``adtally.jobs``.
"""

from adtally.settings import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
