"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and a folder holding ``search_logs``,
``geography``, ``raw_log_lines`` and ``json_log_lines`` as Parquet, and
returns the job's result as a DataFrame. Jobs that write datasets do so in a
fresh folder below the session's checkpoint folder and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake import tables
from searchlake.functions.columns import array_length as array_length_col
from searchlake.functions.literals import python_literal_to_json as literal_to_json_col
from searchlake.operators import cleaning, enrich, fill, hierarchy
from searchlake.operators.joins import lookup_join
from searchlake.plans import activity, behaviour, load, normalize, privacy, publishing, reports
from searchlake.schemas import (
    AREA_LEVELS, BROKER_COLUMNS, CLEAN_SCHEMA, ENRICHED_COLUMNS, ENRICHED_SCHEMA, LIVING_AREA_DEFAULTS,
    PRICE_DEFAULTS,
)
from searchlake.session import new_work_dir
from searchlake.sinks.files import write_parquet, write_parquet_partitioned
from searchlake.sources import json_logs


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.search_logs(spark, folder)


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.select_fields(_logs(spark, folder))


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.area_countries(tables.geography(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return load.clean_search_data(_logs(spark, folder))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_searches(_clean(spark, folder), _lookup(spark, folder))


# Cleaning operators over the 21 search fields.

def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 search fields the load keeps, in their stored order, for every logged row."""
    return _fields(spark, folder)


def drop_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The log without the broker columns and the free-text keywords."""
    return cleaning.drop_fields(_logs(spark, folder), [*BROKER_COLUMNS, "keywords"])


def drop_all_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Logged rows with at least one of the 21 search fields set."""
    return cleaning.drop_all_null_rows(_fields(spark, folder))


def drop_broker_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Logged rows not made by a broker (brokerID NULL)."""
    return cleaning.keep_null_rows(_fields(spark, folder), "brokerID")


def drop_broker_group_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Logged rows not made by a broker group (brokerIDs NULL or empty, in any ANSI mode)."""
    return cleaning.keep_empty_array_rows(_fields(spark, folder), "brokerIDs")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct combination of the 21 search fields, arrays compared in order."""
    return cleaning.distinct_rows(_fields(spark, folder))


def array_length(spark: SparkSession, folder: str) -> DataFrame:
    """Element counts of each row's area and broker-group arrays; a NULL array gives -1."""
    return _logs(spark, folder).select(
        "searchId",
        array_length_col("areaIDs").cast("int").alias("areaCount"),
        array_length_col("brokerIDs").cast("int").alias("brokerCount"),
    )


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Living-area bounds with the portal's constant defaults filled in."""
    out = _logs(spark, folder).select("searchId", "livingAreaLow", "livingAreaHigh")
    for column, value in LIVING_AREA_DEFAULTS.items():
        out = fill.fill_constant(out, column, value)
    return out


def fill_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Price bounds with the defaults for exactly 'sale' or 'rent' filled in."""
    out = _logs(spark, folder).select("searchId", "listingType", "priceLow", "priceHigh")
    for column in ("priceLow", "priceHigh"):
        out = fill.fill_by_category(
            out, column, "listingType", {kind: v[column] for kind, v in PRICE_DEFAULTS.items()}
        )
    return out


def fill_search_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 search fields of every row with all six range defaults applied."""
    return fill.fill_search_ranges(_fields(spark, folder))


def clean_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated searches without all-NULL and broker-made rows, broker columns dropped."""
    return cleaning.clean_searches(_logs(spark, folder))


def clean_search_data(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the clean dataset, cleaned searches with defaults filled, and returns what was stored."""
    return write_clean_parquet(spark, folder)


# Geography hierarchy.

def cast_numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parent ids parsed from their stored text, flagging text that is not an integral number."""
    return hierarchy.cast_numeric_keys(tables.geography(spark, folder))


def area_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The area-to-country lookup: every area labelled with its root's name, NULL if unresolvable."""
    return _lookup(spark, folder)


def resolve_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every area's root id, country and depth below the root."""
    return hierarchy.resolve_roots(tables.geography(spark, folder))


def unresolved_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas that cannot be traced to a country, with the first problem met walking up."""
    return hierarchy.unresolved_areas(tables.geography(spark, folder))


def area_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The chain of area ids from the country down to each resolvable area."""
    return hierarchy.area_paths(tables.geography(spark, folder))


def geography_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many areas each country has at each depth of the hierarchy."""
    return reports.geography_depth_profile(hierarchy.resolve_hierarchy(tables.geography(spark, folder)))


# Enrichment.

def explode_area_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per searched area of every logged row, with its 1-based position."""
    return enrich.explode_with_position(_logs(spark, folder), "areaIDs", "areaID", ("searchId",))


def left_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every searched area of every logged row tagged with its country (NULL when unknown)."""
    exploded = _logs(spark, folder).select("searchId", F.explode("areaIDs").alias("areaID"))
    return enrich.left_lookup_join(exploded, _lookup(spark, folder)).select("searchId", "areaID", "country")


def enrich_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Stores one row per searched area of each clean search, by country, and returns what was stored."""
    return write_enriched_by_country(spark, folder).select(*ENRICHED_COLUMNS)


def enrich_with_area_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with region, prefecture and municipality; one hierarchy pass gives all four names."""
    resolved = hierarchy.resolve_hierarchy(tables.geography(spark, folder), with_levels=True)
    lookup = resolved.select("geographyId", "country", *AREA_LEVELS)
    exploded = enrich.explode_array(_clean(spark, folder), "areaIDs", "areaID")
    tagged = lookup_join(exploded, lookup, "areaID", "geographyId", "left")
    return tagged.select(*ENRICHED_COLUMNS, *AREA_LEVELS)


# Reports.

def area_searches_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Area searches by non-brokers per country, the analysis the partitioned output serves."""
    return reports.area_searches_by_country(_enriched(spark, folder))


def searches_by_country_listing_type(spark: SparkSession, folder: str) -> DataFrame:
    """Area mentions and distinct clean searches per country and listing type."""
    return reports.searches_by_country_listing_type(_clean(spark, folder), _lookup(spark, folder))


def price_bounds_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and extreme price bounds per country for sale and rent searches."""
    return reports.price_bounds_by_country(_enriched(spark, folder))


def price_demand_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How many area searches a property would match at any price, per country, for sale and rent."""
    return reports.price_demand_curve(_enriched(spark, folder))


def price_percentiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the upper price bound per country and type."""
    return reports.price_percentiles_by_country(_enriched(spark, folder))


def distinct_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct signed-in users searching each country."""
    return reports.distinct_users_by_country(_logs(spark, folder), _lookup(spark, folder))


def top_areas_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most searched areas of each country, with their names."""
    return reports.top_areas_per_country(_enriched(spark, folder), tables.geography(spark, folder))


def amenity_demand_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How often each amenity filter is set, and set to true, per country."""
    return reports.amenity_demand_by_country(_enriched(spark, folder))


def daily_searches_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Area searches per day of the search date and country."""
    return reports.daily_searches_by_country(_enriched(spark, folder))


def area_type_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Area searches per country and level of the searched area (region, prefecture, ...)."""
    return reports.area_type_demand(_enriched(spark, folder), tables.geography(spark, folder))


def unknown_search_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Searched ids without a country, how often each is searched, and whether it exists."""
    return reports.unknown_search_areas(_enriched(spark, folder), tables.geography(spark, folder))


def broker_search_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Searches removed as broker-made, per broker id, as own and as group searches."""
    return reports.broker_search_activity(_logs(spark, folder))


def category_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Area searches per property category and country."""
    return reports.category_mix_by_country(_enriched(spark, folder))


def device_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-broker searches per device and country."""
    return reports.device_mix_by_country(_logs(spark, folder), _lookup(spark, folder))


def rooms_demand_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Area searches per minimum room count and country."""
    return reports.rooms_demand_by_country(_enriched(spark, folder))


def inverted_price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Clean searches whose lower price bound exceeds the upper one, per listing type."""
    return reports.inverted_price_ranges(_clean(spark, folder))


def duplicate_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed records and repeated searches in the raw log, as one row of counts."""
    return reports.duplicate_search_report(_logs(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred signed-in users with the most distinct searches."""
    return reports.top_users(_logs(spark, folder))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records per arrival day, and those logged more than an hour after the search ran."""
    return reports.late_arrivals_by_day(_logs(spark, folder))


def frequent_search_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas holding at least one percent of all area searches, with their counts."""
    return reports.frequent_search_areas(_enriched(spark, folder))


def area_rollup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Self and subtree mentions per area; one hierarchy pass gives both the lookup and the paths."""
    resolved = hierarchy.resolve_hierarchy(tables.geography(spark, folder), with_paths=True)
    enriched = enrich.enrich_searches(_clean(spark, folder), resolved.select("geographyId", "country"))
    paths = resolved.where(F.col("reason").isNull()).select("geographyId", "depth", "path")
    return reports.area_rollup_counts(enriched, paths)


def load_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each cleaning stage and of the enriched output."""
    return reports.load_quality_report(_logs(spark, folder), _lookup(spark, folder))


# Log lines.

def python_literal_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw log line converted to JSON text, NULL where the line is not a valid literal."""
    return tables.raw_log_lines(spark, folder).select("file", "lineNo", literal_to_json_col("value").alias("json"))


def normalize_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the raw log as JSON lines, one folder per file, and its invalid lines as rejects; returns the valid lines."""
    return write_json_lines(spark, folder)


def parse_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stores accepted JSON log lines, parsed with the declared schema, and rejected ones; returns the accepted."""
    root = new_work_dir(spark, "parsed")
    accepted, rejected = json_logs.store_json_lines(tables.json_log_lines(spark, folder), f"{root}/lines")
    rejected.write.parquet(f"{root}/rejected")
    return accepted


def quarantine_bad_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """JSON log lines the load must reject instead of loading as NULL rows."""
    return json_logs.quarantine_bad_json_lines(tables.json_log_lines(spark, folder))


def json_field_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Type errors per log file and field, to catch a changed log writer early."""
    return json_logs.json_field_type_errors(tables.json_log_lines(spark, folder))


def union_log_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted JSON lines with the fields only some log writers emit, absent keys as NULL."""
    return json_logs.union_log_schemas(tables.json_log_lines(spark, folder))


# Writers: each run writes below a fresh folder and returns what it stored.

def write_clean_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean dataset as unpartitioned Parquet and returns what was stored."""
    out = new_work_dir(spark, "clean") + "/clean_data"
    write_parquet(_clean(spark, folder), out)
    return spark.read.schema(CLEAN_SCHEMA).parquet(out)


def _write_enriched(spark: SparkSession, folder: str) -> str:
    out = new_work_dir(spark, "enriched") + "/enriched"
    write_parquet_partitioned(_enriched(spark, folder).select(*ENRICHED_COLUMNS), out, "country")
    return out


def write_enriched_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the enriched dataset partitioned by country and returns what was stored."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(_write_enriched(spark, folder))


def read_country_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched rows of the alphabetically first country, read from its folder only."""
    out = _write_enriched(spark, folder)
    roots = hierarchy.resolve_roots(tables.geography(spark, folder))
    first = roots.where(F.col("depth") == 0).agg(F.min("country")).first()[0]
    return read_country(spark, out, first)


def read_country(spark: SparkSession, enriched_path: str, country: str | None) -> DataFrame:
    """Rows of one country from a country-partitioned dataset; the filter prunes folders."""
    data = spark.read.schema(ENRICHED_SCHEMA).parquet(enriched_path)
    match = F.col("country").isNull() if country is None else F.col("country") == F.lit(country)
    return data.where(match)


def compact_enriched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes a load, rewrites its enriched data into evenly sized files per country, and reads it back."""
    root = new_work_dir(spark, "compact")
    publishing.publish_load(_logs(spark, folder), tables.geography(spark, folder), root, "first")
    publishing.compact_enriched(spark, root)
    return publishing.read_enriched(spark, root)


def write_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the raw log into one JSON-lines folder per file, then read the valid lines back."""
    from searchlake.sources.text_lines import scan_text_lines

    root = new_work_dir(spark, "normalized")
    normalize.run_normalize(tables.raw_log_lines(spark, folder), f"{root}/json", f"{root}/rejected")
    return scan_text_lines(spark, f"{root}/json").where(F.col("value") != "")


def merge_new_searches(spark: SparkSession, folder: str, hours_per_job: int = 168) -> DataFrame:
    """Merge the log hour by hour into a fresh store and return the clean data.

    Every hour of loggedAt is its own batch; a week of hourly batches is
    applied per Spark job, which stores exactly what hour-by-hour merges
    would (see ``merge_hour_batches``).
    """
    from searchlake.plans.merge import merge_log_by_hour

    store = new_work_dir(spark, "merge") + "/store"
    return merge_log_by_hour(spark, _logs(spark, folder), store, hours_per_job)


def listing_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Label searches with a missing or unrecognised listing type as sale or rent ; the held-out accuracy is stored beside the labels."""
    from searchlake.plans.classifier import classifier_records, label_listing_types

    return label_listing_types(classifier_records(_logs(spark, folder)), new_work_dir(spark, "listing-types"))


def broker_area_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Broker-made searches removed by the load, counted per country they point to."""
    return reports.broker_area_focus(_logs(spark, folder), _lookup(spark, folder))


def session_search_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct searches per browsing session, summarised per device."""
    return reports.session_search_depth(_logs(spark, folder))


def searches_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Area searches rolled up to each region and prefecture, with the share of the country's total."""
    resolved = hierarchy.resolve_hierarchy(tables.geography(spark, folder), with_levels=True)
    enriched = enrich.enrich_searches(_clean(spark, folder), resolved.select("geographyId", "country"))
    return reports.searches_by_region(enriched, resolved)


def repeat_search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """How price bounds and areas change between consecutive searches of one session, per country."""
    return behaviour.repeat_search_sessions(tables.read_table(spark, folder, "session_searches"), _lookup(spark, folder))


def related_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The ten areas most often searched together with each area, to suggest where else to look."""
    return behaviour.related_areas(_clean(spark, folder))


def municipality_survey_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users' ratings per question of each municipality, and of each country as a whole."""
    levels = hierarchy.resolve_hierarchy(tables.geography(spark, folder), with_levels=True)
    return behaviour.municipality_survey_summary(tables.read_table(spark, folder, "survey_answers"), levels)


def search_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """For every search, what its user had searched and rated before it."""
    return activity.search_history_features(
        tables.read_table(spark, folder, "session_searches"), tables.read_table(spark, folder, "survey_answers")
    )


def rising_areas(spark: SparkSession, folder: str) -> DataFrame:
    """For every day the ten areas of each country that gained most searches over the week before."""
    return activity.rising_areas(_enriched(spark, folder))


def active_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active users by country and device, from stored daily summaries."""
    summaries = new_work_dir(spark, "active-users")
    activity.summarize_users(_logs(spark, folder), _lookup(spark, folder), summaries)
    return activity.active_users(spark.read.parquet(summaries))


def anonymous_area_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Search demand per area for outsiders: each figure rests on at least ten users."""
    return privacy.anonymous_area_demand(_logs(spark, folder), tables.geography(spark, folder))
