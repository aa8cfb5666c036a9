"""Location resolution: gazetteer hits, addresses, US states.

The gazetteer stands in for a live geocoding service: it holds the ranked
search hits of each location string. It is reduced once to the best hit per
location, so each post costs one hash-join probe instead of a network call.
The reduced gazetteer and the 50-row state table are small dimension tables;
Spark broadcasts them when its size estimate is under the broadcast threshold
and otherwise falls back to a shuffle join with adaptive skew splitting,
which matters because a few locations carry most posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.functions.address import address_parts
from statemood.operators.joins import fresh_key

US_COUNTRY = "United States"


def top_geocode_hits(geo_hits: DataFrame) -> DataFrame:
    """Best-ranked hit per location string: query, hit_rank, display_name, lat, lon.

    ``min`` over a struct led by ``hit_rank`` is a partial aggregate, so hot
    queries are combined map-side before the shuffle.
    """
    best = F.min(F.struct("hit_rank", "display_name", "lat", "lon")).alias("hit")
    return geo_hits.groupBy("query").agg(best).select("query", "hit.*")


def parsed_addresses(geo_hits: DataFrame) -> DataFrame:
    """One row per distinct display name with its (state_1, state_2, country)."""
    names = geo_hits.select("display_name").distinct()
    return names.select("display_name", address_parts("display_name").alias("a")).select(
        "display_name", "a.*")


def geocode(df: DataFrame, top_hits: DataFrame, location_col: str = "user_location") -> DataFrame:
    """Attach latitude, longitude, state_1, state_2 and country from the top hit.

    The location must equal the hit's query exactly; null or empty locations
    match nothing, and a miss leaves all five columns null. Where the gazetteer
    is too large to broadcast, a location that most posts share is split over
    several tasks.
    """
    hits = top_hits.select(
        fresh_key("query").alias("_geo_query"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        address_parts("display_name").alias("_geo_parts"))
    loc = F.col(location_col)
    joined = df.join(hits, (loc == F.col("_geo_query")) & (loc != F.lit("")), "left")
    return joined.select(
        *[F.col(c) for c in df.columns], "latitude", "longitude",
        F.col("_geo_parts.state_1").alias("state_1"),
        F.col("_geo_parts.state_2").alias("state_2"),
        F.col("_geo_parts.country").alias("country"))


# Second-level address parts that are not states and must not fall back to
# the town name before them (prefer_second mode).
NON_STATE_REGIONS = ("District of Columbia",)


def resolve_state(df: DataFrame, states: DataFrame, state_1: str = "state_1",
                  state_2: str = "state_2", prefer_second: bool = False) -> DataFrame:
    """Add ``state`` and ``state_code``: state_1 if it names a state, else state_2.

    Names compare exactly. With ``prefer_second`` state_2 is tried first, and
    a state_2 naming a non-state region such as the District of Columbia
    resolves to no state, so 'Washington, District of Columbia' is not placed
    in Washington and 'Indiana, Pennsylvania' is placed in Pennsylvania.
    """
    first, second = (state_2, state_1) if prefer_second else (state_1, state_2)
    s1 = states.select(F.col("state").alias("_s1_state"), F.col("state_code").alias("_s1_code"))
    s2 = states.select(F.col("state").alias("_s2_state"), F.col("state_code").alias("_s2_code"))
    fallback = F.col(second) == F.col("_s2_state")
    if prefer_second:
        fallback = fallback & ~F.coalesce(F.col(first).isin(*NON_STATE_REGIONS), F.lit(False))
    out = (df.join(s1, F.col(first) == F.col("_s1_state"), "left")
             .join(s2, fallback, "left"))
    return out.select(
        *[F.col(c) for c in df.columns],
        F.coalesce("_s1_state", "_s2_state").alias("state"),
        F.when(F.col("_s1_state").isNotNull(), F.col("_s1_code"))
         .otherwise(F.col("_s2_code")).alias("state_code"))


def is_us(country: Column | str = "country") -> Column:
    """True when the country is exactly 'United States' (case-sensitive)."""
    c = F.col(country) if isinstance(country, str) else country
    return c == F.lit(US_COUNTRY)


def filter_country(df: DataFrame, country: str = US_COUNTRY) -> DataFrame:
    """Keep rows whose country equals ``country`` exactly; null is dropped."""
    return df.where(F.col("country") == F.lit(country))


def filter_known_states(df: DataFrame, states: DataFrame, state_col: str = "state") -> DataFrame:
    """Keep rows whose state is exactly one of the state names (semi join)."""
    names = states.select(F.col("state").alias("_known_state"))
    return df.join(names, F.col(state_col) == F.col("_known_state"), "left_semi")


def resolved_us_posts(archive: DataFrame, states: DataFrame) -> DataFrame:
    """Archived posts in the United States whose state resolves, with state columns."""
    return resolve_state(archive.where(is_us()), states).where(F.col("state").isNotNull())


def geocode_outcomes(archive: DataFrame, states: DataFrame) -> DataFrame:
    """Count archived posts per subject by how location resolution ended."""
    resolved = resolve_state(archive.select("name", "user_location", "country",
                                            "state_1", "state_2"), states)
    loc = F.col("user_location")
    outcome = (F.when(loc.isNull() | (loc == ""), F.lit("no_location"))
                .when(F.col("country").isNull(), F.lit("no_hit"))
                .when(~is_us(), F.lit("not_us"))
                .when(F.col("state").isNull(), F.lit("no_state"))
                .otherwise(F.lit("resolved")))
    return resolved.groupBy("name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("posts"))
