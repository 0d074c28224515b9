"""A hand-checked eleven-ad archive (made up for the tests) with known report values."""

import datetime as dt

from adtally.schemas import ADS, AFFILIATIONS, EXCHANGE_RATES

D = dt.date
T = dt.datetime
AS_OF = D(2019, 11, 10)


def _ad(i, funder, currency, lo, hi, start, stop, active, off=None, body=None, page_id="9"):
    return (
        i, T(2019, 1, 1), body or f"creative {i}", None, None, None,
        T(2019, *start), T(2019, *stop) if stop else None, currency,
        f"https://adarchive.example/library/?id={i}", page_id, f"page {page_id}", funder,
        lo, hi, 1000, 1999, T(2019, 11, 9), 21, active, T(2019, *off) if off else None,
    )


ADS_ROWS = [
    _ad(1, "Alpha", "GBP", 9000, 9999, (11, 1), (11, 4), True, body="shared text"),
    _ad(2, "Alpha", "USD", 500, 999, (11, 1), (11, 4), True, body="shared text", page_id="10"),
    _ad(3, "Alpha", "GBP", 300, None, (11, 5), None, True),
    _ad(4, "Beta", "GBP", 9000, 10000, (11, 1), (11, 2), True),
    _ad(5, None, "GBP", 0, 200, (11, 2), (11, 2), None),
    _ad(6, None, "USD", 500, 999, (11, 1), (11, 1), True),
    _ad(7, "Alpha", "GBP", 100, 199, (11, 2), (11, 8), False, off=(11, 3)),
    _ad(8, "Alpha", "GBP", 400, 499, (8, 23), (8, 26), True),
    _ad(9, "Alpha", "GBP", 0, 99, (11, 12), None, True),
    _ad(10, "Alpha", None, 0, 99, (11, 1), (11, 1), True),
    _ad(11, "Alpha", "GBP", 0, 99, (11, 1), (11, 2), False),
]
LABEL_ROWS = [
    ("Alpha", "labour", "leave", T(2019, 10, 1)),
    ("Alpha", "green", "remain", T(2019, 10, 1)),
]
RATE_ROWS = [("USD", D(2019, 11, 1), 1.25), ("USD", D(2019, 11, 4), 1.25)]


def frames(spark):
    return (spark.createDataFrame(ADS_ROWS, ADS), spark.createDataFrame(LABEL_ROWS, AFFILIATIONS),
            spark.createDataFrame(RATE_ROWS, EXCHANGE_RATES))
