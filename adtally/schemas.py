"""Fixed schemas of every stored table and of the landed JSON payloads.

Nothing is inferred: sources read with these types, so a malformed file
fails or yields NULLs instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADS = _struct(
    ("id", L), ("creation_time", TS),
    ("creative_body", S), ("creative_link_caption", S),
    ("creative_link_description", S), ("creative_link_title", S),
    ("delivery_start_time", TS), ("delivery_stop_time", TS),
    ("currency", S), ("snapshot_url", S), ("page_id", S), ("page_name", S),
    ("funding_entity", S),
    ("spend_lower", L), ("spend_upper", L), ("impressions_lower", L), ("impressions_upper", L),
    ("capture_date_time", TS), ("batch_id", L), ("active", B), ("became_inactive", TS),
)
ADS_COLUMNS = [f.name for f in ADS.fields]

# The columns a poll compares to decide whether an ad changed.
COMPARED_COLUMNS = [
    "creative_body", "creative_link_caption", "creative_link_description", "creative_link_title",
    "currency", "snapshot_url", "page_id", "page_name", "funding_entity",
    "spend_lower", "spend_upper", "impressions_lower", "impressions_upper",
]
CREATIVE_COLUMNS = [
    "creative_body", "creative_link_caption", "creative_link_description", "creative_link_title",
]

AD_KEYWORDS = _struct(("ad_id", L), ("keyword", S), ("batch_id", L))
AD_REGIONS = _struct(("ad_id", L), ("region", S), ("percentage", D), ("batch_id", L))
AD_DEMOGRAPHICS = _struct(("ad_id", L), ("age", S), ("gender", S), ("percentage", D), ("batch_id", L))
AD_PAGES = _struct(
    ("landing_id", L), ("batch_id", L), ("term", S), ("term_no", I), ("page_no", I),
    ("fetched_at", TS), ("body", S),
)
POLLS = _struct(("id", L), ("start_time", TS), ("end_time", TS), ("active_only", B))
SEARCH_TERMS = _struct(("term", S), ("date_added", TS))
EXCHANGE_RATES = _struct(("currency", S), ("rate_date", DATE), ("gbp_value", D))
RATE_FETCHES = _struct(("fetch_id", L), ("fetched_at", TS), ("body", S))
AFFILIATIONS = _struct(
    ("funding_entity", S), ("affiliation_party", S), ("affiliation_brexit", S), ("date_added", TS),
)
AFFILIATION_SHEETS = _struct(
    ("sheet_id", L), ("upload_no", I), ("file_no", I), ("uploaded_at", TS), ("body", S),
)
PAGE_LANDINGS = _struct(("landing_id", L), ("landed_at", TS))
WALK_CLOSINGS = _struct(("closing_id", L), ("batch_id", L), ("term", S), ("pages", L), ("closed_at", TS))
AD_TRANSCRIPTS = _struct(("ad_id", L), ("transcript", S))
SIGHTING_LOG = _struct(("batch_id", L), ("ad_id", L))

TABLES: dict[str, T.StructType] = {
    "ads": ADS,
    "ad_keywords": AD_KEYWORDS,
    "ad_regions": AD_REGIONS,
    "ad_demographics": AD_DEMOGRAPHICS,
    "ad_pages": AD_PAGES,
    "polls": POLLS,
    "search_terms": SEARCH_TERMS,
    "exchange_rates": EXCHANGE_RATES,
    "rate_fetches": RATE_FETCHES,
    "funding_entity_affiliations": AFFILIATIONS,
    "affiliation_sheets": AFFILIATION_SHEETS,
    "page_landings": PAGE_LANDINGS,
    "walk_closings": WALK_CLOSINGS,
    "ad_transcripts": AD_TRANSCRIPTS,
}

QUARANTINE = _struct(
    ("landing_id", L), ("batch_id", L), ("term", S), ("page_no", I), ("position", I),
    ("ad_snapshot_url", S),
)

AD_PLATFORMS = _struct(("ad_id", L), ("platform", S), ("batch_id", L))
# One row per version of an ad; the poll that ends it is the next version's.
AD_VERSIONS = _struct(
    ("ad_id", L), ("version", I), ("from_batch", L), ("funding_entity", S),
    ("spend_lower", L), ("spend_upper", L), ("impressions_lower", L), ("impressions_upper", L),
    ("changed", T.ArrayType(S)),
)
PUBLICATIONS = _struct(
    ("batch_id", L), ("mark_before", L), ("mark_after", L), ("exported", L), ("superseded", L), ("published", L),
)
POLL_REPAIRS = _struct(("batch_id", L), ("ad_id", L), ("effect", S), ("changed", T.ArrayType(S)))
# Funders that passed the spend threshold, and the poll that made them; NULL where they had before the first poll.
LARGE_FUNDER_LOG = _struct(
    ("batch_id", L), ("funding_entity", S), ("ads", L), ("spend_upper", L), ("spend_upper_before", L),
    ("affiliation_party", S), ("affiliation_brexit", S),
)
PARTY_SPEND_REPORTS = _struct(("batch_id", L), ("affiliation_party", S), ("delivery_day", DATE), ("daily_mid", D))
REJECTED_LABELS = _struct(
    ("funding_entity", S), ("affiliation_party", S), ("affiliation_brexit", S), ("upload_no", I),
)


def _report(required: tuple[str, ...], *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


_LABELLED = (("funding_entity", S), ("affiliation_party", S), ("affiliation_brexit", S))
_MEASURES = tuple((f"{kind}_{bound}", D) for kind in ("spend_gbp", "impressions") for bound in ("lower", "upper", "mid"))

# The report tables. Columns that are not nullable are required: a table with a NULL there is refused.
REPORT_TABLES: dict[str, T.StructType] = {
    "ads_delivery": _report(("ad_id",), ("ad_id", L), ("delivery_start", DATE), ("delivery_end", DATE),
                            ("currently_running", B), ("days_running", L), ("batch_id", L)),
    "ads_daily": _report(("ad_id", "delivery_day", "added_date_time"), ("ad_id", L), ("delivery_day", DATE), *_LABELLED,
                         ("page_id", S), ("page_name", S), *_MEASURES, ("added_date_time", TS), ("batch_id", L)),
    "ads_daily_agg": _report(("delivery_day",), ("delivery_day", DATE), *_LABELLED, *_MEASURES),
    "top_ads": _report(("delivery_day",), ("delivery_day", DATE), *_LABELLED, *((c, S) for c in CREATIVE_COLUMNS),
                       *_MEASURES, ("snapshot_url", S), ("page_id", S), ("page_name", S), ("instances", L)),
}

# Tables kept by versioned stores, beside the stored inputs.
STORE_TABLES: dict[str, T.StructType] = {
    **TABLES, "sighting_log": SIGHTING_LOG, "unparsable_sightings": QUARANTINE, "ad_platforms": AD_PLATFORMS,
    "ad_versions": AD_VERSIONS, "published_ads": ADS, "publications": PUBLICATIONS, "rejected_labels": REJECTED_LABELS,
    "poll_repairs": POLL_REPAIRS, "large_funder_log": LARGE_FUNDER_LOG, "party_spend_reports": PARTY_SPEND_REPORTS,
    **REPORT_TABLES,
}
# Logs that are stored in one folder for each value of a column.
PARTITIONED = {"sighting_log": "batch_id"}

# One landed response page of the ad archive. Numbers arrive as text and are
# cast later, so an odd value becomes NULL instead of failing the page.
_BOUNDS = _struct(("lower_bound", S), ("upper_bound", S))
AD_OBJECT = _struct(
    ("ad_snapshot_url", S), ("ad_creation_time", S),
    ("ad_delivery_start_time", S), ("ad_delivery_stop_time", S),
    ("ad_creative_body", S), ("ad_creative_link_caption", S),
    ("ad_creative_link_description", S), ("ad_creative_link_title", S),
    ("currency", S), ("page_id", S), ("page_name", S), ("funding_entity", S),
    ("publisher_platforms", T.ArrayType(S)),
    ("spend", _BOUNDS), ("impressions", _BOUNDS),
    ("region_distribution", T.ArrayType(_struct(("region", S), ("percentage", S)))),
    ("demographic_distribution", T.ArrayType(_struct(("age", S), ("gender", S), ("percentage", S)))),
)
PAGE_BODY = _struct(
    ("data", T.ArrayType(AD_OBJECT)),
    ("paging", _struct(("next", S))),
    ("error", _struct(("message", S), ("type", S), ("code", S))),
)

# One exchange-rate payload: day, then currency, then units per one GBP.
RATE_BODY = _struct(
    ("rates", T.MapType(S, T.MapType(S, D))),
    ("start_at", S), ("end_at", S), ("base", S), ("error", S),
)

# Shapes of the share lists carried on an ad row.
REGION_SHARE = _struct(("region", S), ("percentage", D))
DEMOGRAPHIC_SHARE = _struct(("age", S), ("gender", S), ("percentage", D))
