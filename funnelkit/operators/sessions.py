"""Web-analytics sessions: city page views per session group, campaign
reallocation of visits to cities, and traffic facts built from sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.allocation import credit_sql
from funnelkit.functions.calendar import utc_date
from funnelkit.functions.text import contains_any, contains_ci, first_match
from funnelkit.operators.facts import fact_rows
from funnelkit.operators.geography import city_regions
from funnelkit.operators.joins import small_side

# Page-path words that mark a view of each city's pages (case-sensitive substrings).
CITY_PAGES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("dallas", ("dallas", "park-district")),
    ("irvine", ("irvine", "park-place", "orange_county")),
    ("london", ("london", "hammersmith", "st-mary", "st-martin")),
)

GROUP = ["visit_date", "medium", "source", "campaign", "continent"]


def session_locations(sessions: DataFrame, hits: DataFrame, pages=CITY_PAGES) -> DataFrame:
    """Sessions per day, medium, source, campaign and continent, and how many viewed each city.

    Hits are reduced to one row of city flags per visit (a partial
    aggregation), then left-joined to sessions; hits of unknown visits
    vanish in that join and repeated hits change no flag. A visit id is
    unique in sessions, so counting session rows counts distinct visits
    without a distinct aggregation.
    """
    flags = hits.groupBy("visit_id").agg(
        *[F.max(contains_any("page_path", words).cast("int")).alias(f"{city}_seen") for city, words in pages]
    )
    visits = sessions.select("visit_id", utc_date("visit_start_time").alias("visit_date"), *GROUP[1:])
    joined = visits.join(flags, "visit_id", "left")
    return joined.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.count_if(F.col(f"{city}_seen") == 1).alias(f"{city}_visits") for city, _ in pages],
    )


def campaign_reallocation(located: DataFrame, pages=CITY_PAGES) -> DataFrame:
    """Gives a city all of a group's visits when the campaign names it; the rest is unassigned.

    Four rows per group: unassigned, then one per city. The unassigned
    count may be negative when pages and campaign both point at cities.
    """
    updated = located
    for city, _ in pages:
        updated = updated.withColumn(
            f"{city}_visits",
            F.when(F.coalesce(contains_ci("campaign", city), F.lit(False)), F.col("visits")).otherwise(
                F.col(f"{city}_visits")
            ),
        )
    unassigned = F.col("visits")
    for city, _ in pages:
        unassigned = unassigned - F.col(f"{city}_visits")
    buckets = F.array(
        F.struct(F.lit("unassigned").alias("location"), unassigned.alias("visits")),
        *[F.struct(F.lit(city).alias("location"), F.col(f"{city}_visits").alias("visits")) for city, _ in pages],
    )
    return updated.select(*GROUP, F.inline(buckets))


# Continents whose sessions count as traffic for the sites.
TRAFFIC_CONTINENTS = ("Americas", "(not set)", "Europe")


def campaign_traffic_facts(
    reallocated: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Web-traffic fact rows from reallocated session counts.

    Keeps sessions from the site continents. The location bucket gives the city, the campaign
    text the product (Team, Share, Meet, else unspecified), the medium the
    paid flag (cpc, ppc or paid). Counts are split over products like web
    traffic; the cohort date is the event date.
    """
    kept = reallocated.where(F.col("continent").isin(*TRAFFIC_CONTINENTS))
    city_names = tuple((city, label) for city, label in config.city_rules)
    regions = small_side(city_regions(geo).select("city", "region"))
    pre = (
        kept.select(
            F.col("visit_date").alias("event_date"),
            F.col("visit_date").alias("cohort_date"),
            F.coalesce(contains_any("medium", ("cpc", "ppc", "paid"), ignore_case=True), F.lit(False))
            .cast("int")
            .alias("is_paid"),
            F.lit(config.unspecified).alias("unit"),
            first_match("location", city_names, config.unspecified).alias("city"),
            first_match("campaign", tuple((p.lower(), p) for p in config.products), config.unspecified).alias(
                "product_stated"
            ),
            "visits",
        )
        .join(regions, "city", "left")
    )
    credits = credit_sql("product_stated", "visits", "exact_strict", config)
    return fact_rows(pre, "web_traffic", credits, config)
