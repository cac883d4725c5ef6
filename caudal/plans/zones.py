"""Zone keys: the canonical zone names used as the join key across all sources.

A key is the normalized name after a single alias lookup. Sources are first reduced to their
distinct raw names, so normalization runs once per name rather than once per row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import sum_or_zero
from caudal.functions.text import normalize_name
from caudal.operators.graphs import resolve_chain_roots
from caudal.operators.joins import lookup_join
from caudal.operators.similarity import find_fuzzy_matches
from caudal.operators.unions import union_with_label
from caudal.session import materialize

_ZONE_TABLE_NAME = "superficie"


def build_alias_mapping(aliases: DataFrame) -> DataFrame:
    """Map each normalized variant `name` to its `target`, taking the minimum if it has several."""
    return (
        aliases.groupBy(normalize_name("variante").alias("name"))
        .agg(F.min(normalize_name("alcaldia")).alias("target"))
        .dropna()
    )


def with_zone_key(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `normalized` and `zone_key` to a DataFrame that is already grouped by `alcaldia`."""
    normalized = df.withColumn("normalized", normalize_name("alcaldia"))
    return _resolve_zone_key(
        normalized.join(_build_alias_lookup(aliases), "normalized", "left")
    )


def with_zone_key_skewed(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `zone_key` to an unaggregated or streaming DataFrame that may be skewed by zone."""
    if df.isStreaming:
        normalized = df.withColumn("normalized", normalize_name("alcaldia"))
        return _resolve_zone_key(
            lookup_join(normalized, _build_alias_lookup(aliases), ["normalized"])
        ).drop("normalized")
    return lookup_join(df, get_distinct_zone_names(df, aliases), ["alcaldia"])


def get_distinct_zone_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each distinct `alcaldia` with its `zone_key`."""
    return with_zone_key(df.select("alcaldia").distinct(), aliases).drop("normalized")


def sum_by_zone(
    df: DataFrame,
    aliases: DataFrame,
    measures: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum `measures` by zone key (as `alcaldia`) and `extra_keys`, dropping null zone keys."""
    by_raw_name = df.groupBy("alcaldia", *extra_keys).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    return (
        with_zone_key(by_raw_name, aliases)
        .filter("zone_key IS NOT NULL")
        .groupBy(F.col("zone_key").alias("alcaldia"), *extra_keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def get_zone_names_with_land_use(
    df: DataFrame, areas: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Extend `get_distinct_zone_names` with land use and a `listed` flag for zones in `areas`."""
    known_zones = (
        with_zone_key(areas, aliases)
        .groupBy("zone_key")
        .agg(
            F.min("vocacion_principal").alias("vocacion_principal"),
            F.lit(True).alias("listed"),
        )
    )
    return (
        get_distinct_zone_names(df, aliases)
        .join(known_zones, "zone_key", "left")
        .fillna({"listed": False})
    )


def build_zone_key_map(
    sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Return each raw zone name in the sources with its normalized form, zone key and row count."""
    name_counts = (
        _union_zone_names(sources)
        .filter("alcaldia IS NOT NULL")
        .groupBy("alcaldia")
        .count()
    )
    return with_zone_key(name_counts, aliases).selectExpr(
        "alcaldia AS raw_name", "normalized", "zone_key", "count AS row_count"
    )


def reconcile_zone_keys(
    areas: DataFrame, sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Report zone keys that are null, missing from the zone table, or missing from a source."""
    mismatch_type = (
        F.when(F.col("row_count") == 0, F.when(F.col("listed"), "not_in_source"))
        .when(F.col("zone_key").isNull(), "no_name")
        .when(~F.col("listed"), "not_in_base")
    )
    return (
        _count_rows_per_key(areas, sources, aliases)
        .unpivot(["zone_key", "listed"], list(sources), "source_name", "row_count")
        .select(
            "source_name",
            F.coalesce("zone_key", F.lit("")).alias("zone_key"),
            mismatch_type.alias("problem"),
            "row_count",
        )
        .filter("problem IS NOT NULL")
    )


def suggest_aliases(
    areas: DataFrame, sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Suggest the closest fuzzy match in the zone table for each unmatched zone key."""
    keys = materialize(
        _count_rows_per_key(areas, sources, aliases).filter("zone_key IS NOT NULL")
    )
    unmatched = keys.filter(~F.col("listed")).select(
        F.col("zone_key").alias("unmatched_key"),
        sum(map(F.col, sources)).alias("row_count"),
    )
    best_match = F.min(F.struct("distance", "match"))
    suggestions = (
        find_fuzzy_matches(
            unmatched.select("unmatched_key"), keys.filter("listed").select("zone_key")
        )
        .groupBy(F.col("name").alias("unmatched_key"))
        .agg(
            F.count("*").alias("candidates"),
            best_match["match"].alias("suggestion"),
            best_match["distance"].alias("distance"),
        )
    )
    return unmatched.join(suggestions, "unmatched_key", "left").fillna(
        {"candidates": 0}
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final name, flagging chains that run into a cycle."""
    return resolve_chain_roots(build_alias_mapping(aliases)).selectExpr(
        "name AS variante",
        "end AS final_name",
        "int(hops) AS hops",
        "end IS NULL AS circular",
    )


def _build_alias_lookup(aliases: DataFrame) -> DataFrame:
    return build_alias_mapping(aliases).toDF("normalized", "_target")


def _resolve_zone_key(joined: DataFrame) -> DataFrame:
    return joined.withColumn("zone_key", F.coalesce("_target", "normalized")).drop(
        "_target"
    )


def _union_zone_names(sources: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        "source", {name: df.select("alcaldia") for name, df in sources.items()}
    )


def _count_rows_per_key(
    areas: DataFrame, sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Count each source's rows per zone key (including null), and flag keys `listed` in `areas`."""
    name_counts = (
        _union_zone_names({_ZONE_TABLE_NAME: areas, **sources})
        .groupBy("source", "alcaldia")
        .count()
    )
    source = F.col("source")
    return (
        with_zone_key(name_counts, aliases)
        .groupBy("zone_key")
        .agg(
            F.bool_or(
                (source == _ZONE_TABLE_NAME) & F.col("zone_key").isNotNull()
            ).alias("listed"),
            *[
                sum_or_zero(F.when(source == name, F.col("count"))).alias(name)
                for name in sources
            ],
        )
    )
