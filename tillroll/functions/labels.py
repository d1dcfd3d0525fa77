"""Numeric bucketing and country name mappings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries in each sales region, spelt as on the invoices.
REGIONS = {
    "UK and Ireland": ["EIRE", "United Kingdom"],
    "Europe": [
        "Austria",
        "Belgium",
        "Czech Republic",
        "Denmark",
        "Finland",
        "France",
        "Germany",
        "Greece",
        "Italy",
        "Netherlands",
        "Norway",
        "Poland",
        "Portugal",
        "Spain",
        "Sweden",
        "Switzerland",
    ],
    "North America": ["Canada", "USA"],
}
OTHER_REGION = "Other"

# Overrides for invoice country names that differ from the names used on the map.
MAP_NAMES = {
    "Channel Islands": "United Kingdom",
    "Czech Republic": "Czechia",
    "EIRE": "Ireland",
    "European Community": "France",
    "RSA": "South Africa",
    "USA": "United States of America",
}


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def revenue_band(revenue: Column) -> Column:
    """Bucket revenue as ``negative`` (< 0), ``small`` (< 50), ``medium`` (< 150) or ``large``."""
    return first_matching_label(
        {
            "negative": revenue < 0,
            "small": revenue < 50,
            "medium": revenue < 150,
            "large": revenue >= 150,
        }
    )


def quantity_band(quantity: Column) -> Column:
    """Bucket quantity as ``return`` (< 0), ``low`` (0-5), ``normal`` (6-20) or ``high`` (21+)."""
    return first_matching_label(
        {
            "return": quantity < 0,
            "low": quantity.between(0, 5),
            "normal": quantity.between(6, 20),
            "high": quantity >= 21,
        }
    )


def country_to_region(
    country: Column, regions: Mapping[str, Sequence[str]] = REGIONS
) -> Column:
    """Map a country to its sales region by exact match, or to ``Other`` if unmatched or null."""
    matched_region = first_matching_label(
        {region: country.isin(*countries) for region, countries in regions.items()}
    )
    return F.coalesce(matched_region, F.lit(OTHER_REGION))


def country_to_map_name(
    country: Column, overrides: Mapping[str, str] = MAP_NAMES
) -> Column:
    """Return the country name used on the map. Names without an override are unchanged."""
    return F.coalesce(
        *[
            F.when(country == source_name, map_name)
            for source_name, map_name in overrides.items()
        ],
        country
    )
