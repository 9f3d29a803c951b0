"""Normalization of typos and swapped names among records with the same birth date, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    map_from_entries,
    overlay,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from wardline import columns as c
from wardline.operators.blocks import explode_blocking_keys
from wardline.operators.graph import connected_components, star_edges
from wardline.operators.joins import lookup_join
from wardline.sources.scratch import stage


def normalize_name_order(df: DataFrame) -> DataFrame:
    """Use the more frequent order wherever a ``first_name`` and ``last_name`` pair occurs in both orders."""
    name_pair = sort_array(array("first_name", "last_name")).alias("_pair")
    names_df = df.select(c.BIRTHDATE, "first_name", "last_name", name_pair).dropna()
    order_counts_df = names_df.groupBy(*names_df.columns).count()
    pairs_df = order_counts_df.groupBy(c.BIRTHDATE, "_pair").agg(
        F.max(struct("count", "first_name", "last_name")).alias("_usual"),
        count("*").alias("_orders"),
    )
    joined_df = lookup_join(
        df.select("*", name_pair),
        stage(pairs_df.where("_orders > 1")),
        [c.BIRTHDATE, "_pair"],
        "left",
    )
    name_exprs = {
        name: coalesce(f"_usual.{name}", name) for name in ("first_name", "last_name")
    }
    return joined_df.withColumns(name_exprs).select(*df.columns)


def canonicalize_spellings(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """In each field, map values that are one edit apart, directly or transitively, to a canonical spelling.

    Values that differ by an insertion, deletion, substitution or adjacent transposition become equal after deleting at
    most one character from each, so they are linked through their shared deletion variants.
    """
    value = col("value")
    unpivoted_df = df.unpivot(
        [c.PATIENT_ID, c.BIRTHDATE], list(fields), "field", "value"
    ).dropna()
    node = concat_ws("|", c.BIRTHDATE, "field", value).alias("node")
    deletion_hashes = transform(
        sequence(lit(1), length(value) + 1),
        lambda pos: xxhash64(c.BIRTHDATE, "field", overlay(value, lit(""), pos, 1)),
    )
    spellings_df = unpivoted_df.drop(c.PATIENT_ID).distinct()
    variants_df = explode_blocking_keys(
        spellings_df, F.hash(c.BIRTHDATE, "field"), array_distinct(deletion_hashes)
    )
    roots_df = connected_components(
        star_edges(stage(variants_df.select(node, "key")), ["key"])
    )

    map_entry = struct("field", substring_index("root", "|", -1))
    corrections = lookup_join(
        unpivoted_df.select(c.PATIENT_ID, "field", node), roots_df, ["node"]
    ).groupBy(c.PATIENT_ID)
    joined_df = df.join(
        corrections.agg(map_from_entries(collect_set(map_entry)).alias("_shared")),
        c.PATIENT_ID,
        "left",
    )
    return joined_df.withColumns(
        {name: coalesce(col("_shared")[name], name) for name in fields}
    ).drop("_shared")
