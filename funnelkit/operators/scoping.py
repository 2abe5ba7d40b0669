"""Source scoping: limit CRM rows to core sites and known products, and leave
out contacts that came from outreach campaigns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.text import contains_ci
from funnelkit.operators.joins import small_side

CORE_CITIES = ("Dallas", "Irvine", "London")
KNOWN_PRODUCTS = ("Acme Meet", "Acme Share", "Acme Team", "Not Specified")


def scope_contacts(
    contacts: DataFrame,
    geo: DataFrame,
    cities: Sequence[str] = CORE_CITIES,
    products: Sequence[str] = KNOWN_PRODUCTS,
    exclude_source: str = "outreach",
) -> DataFrame:
    """Contacts at a location in ``cities``, with a product in ``products``, not outreach-sourced.

    A null source is kept; a null product or location drops. The site list
    is the location hierarchy filtered to the cities, joined as a broadcast
    semi-join.
    """
    sites = small_side(geo.where(F.col("city").isin(*cities)).select("location_id").distinct())
    outreach = F.coalesce(contains_ci("acquisition_source", exclude_source), F.lit(False))
    kept = contacts.where(F.col("product").isin(*products) & ~outreach)
    return kept.join(sites, "location_id", "left_semi")


def scope_deals(
    deals: DataFrame,
    cities: Sequence[str] = CORE_CITIES,
    exclude_source: str = "outreach",
) -> DataFrame:
    """Deals at a site in ``cities`` that did not come from outreach (a null source is kept)."""
    outreach = F.coalesce(contains_ci("acquisition_source", exclude_source), F.lit(False))
    return deals.where(F.col("city").isin(*cities) & ~outreach)
