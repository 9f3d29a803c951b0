"""Fuzzy record linkage on names, birth details and city, to find duplicate registrations that identifiers miss.

Each field has one or more agreement levels, such as the initial or the full first name. A *rule* specifies one level
per field, and a *candidate group* is a set of records that agree at exactly those levels. Groups whose records all have
identifiers (identity documents) are used to estimate precision, and groups in high-precision strata are linked.

Agreement on frequent values is weaker evidence, so groups are stratified by both rule and frequency bucket
(``commonness``). A large group of "John Doe" records thus falls in a separate stratum, which neither benefits from nor
dilutes the evidence for rare names. Each group counts once regardless of size, and no record pairs are generated.

Identifiers can confirm a match but not refute one, since a person may present different documents each time. Each
stratum's confirmation rate is therefore divided by that of the strongest stratum (Elkan and Noto, "Learning
classifiers from only positive and unlabeled data", 2008).
"""

import itertools
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    left,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from wardline import columns as c
from wardline.analytics.identity import (
    assign_person_ids,
    extract_patient_identifiers,
    link_patients_by_identifiers,
)
from wardline.functions.logic import all_not_null
from wardline.models.spelling import normalize_name_order, canonicalize_spellings
from wardline.operators.blocks import explode_blocking_keys
from wardline.operators.graph import connected_components, star_edges
from wardline.operators.joins import lookup_join
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage

# Agreement levels per field, from loosest to strictest. Each level also requires the preceding ones. All except
# `first_as_written` tolerate a typo and swapped first and last names.
MATCH_FIELDS = (
    ("first_initial", "first_name", "first_as_written"),
    ("last_name",),
    ("birth_name",),
    ("birthdate",),
    ("birthplace",),
    ("city",),
)

# A rule has one level per field, where 0 means the records differ on that field. Rules are sorted loosest first.
MatchRule = tuple[int, ...]
MATCH_RULES: list[MatchRule] = sorted(
    itertools.product(*(range(len(levels) + 1) for levels in MATCH_FIELDS)), key=sum
)[1:]

# A rule's blocking key is the first of these levels that it requires; every rule requires at least one.
# High-cardinality levels come first because they produce the smallest blocks.
BLOCKING_LEVELS = (
    "birthdate",
    "last_name",
    "birth_name",
    "first_name",
    "birthplace",
    "city",
    "first_initial",
)

# The frequency bucket is 0 for values shared by up to this many records, 1 for up to its square, and so on.
FREQUENCY_BUCKET_STEP = 8

# Assume identifiers confirm at least this fraction of true matches, even if the strongest stratum's rate is lower.
MIN_IDENTIFIER_COVERAGE = 0.5

# Weight of the prior. Identifiers miss many true matches, so about this many groups are needed to distinguish a
# stratum from a weaker one.
INHERITED_SAMPLE_SIZE = 10


class MatchStratum(NamedTuple):
    """A stratum of candidate groups, defined by match rule and frequency bucket."""

    rule: MatchRule
    commonness: int


class MatchCounts(NamedTuple):
    """The number of groups whose records all have identifiers, and how many of those are confirmed matches."""

    total: int = 0
    confirmed: int = 0


def fuzzy_patient_linkage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_precision: float = 0.75,
) -> DataFrame:
    """Assign a person ID to each registration by combining identifier matching and fuzzy matching.

    ``paper_person_id`` is the person ID from identifiers alone. ``match_rule`` is the best rule linking the record to
    another, and ``match_precision`` is its estimated precision; both are null if no rule links it. The
    ``linkage_rules`` table reports the evidence for each stratum.
    """
    dataset = Dataset.open(spark, source)
    identifier_links = link_patients_by_identifiers(dataset)
    records = stage(_prepare_linkage_records(dataset, identifier_links))
    candidate_groups = stage(_build_candidate_groups(records))
    count_rows = (
        candidate_groups.groupBy("rule", "commonness")
        .agg(count("confirmed"), count_if("confirmed"))
        .collect()
    )
    match_counts = {
        MatchStratum(MATCH_RULES[rule], frequency_bucket): MatchCounts(*counts)
        for rule, frequency_bucket, *counts in count_rows
    }

    schema = "rule int, commonness int, match_rule string, groups bigint, match_precision double, accepted boolean"
    report_rows = [
        (
            MATCH_RULES.index(stratum.rule),
            stratum.commonness,
            _format_rule_name(stratum.rule),
            match_counts[stratum].total,
            precision,
            precision >= min_precision,
        )
        for stratum, precision in estimate_precision(match_counts).items()
    ]
    strata = save(
        inline_table(spark, report_rows, schema),
        resolve_output_folder(spark, output),
        "linkage_rules",
    )

    accepted_groups = candidate_groups.join(
        broadcast(strata.where("accepted")), ["rule", "commonness"]
    )
    accepted_groups = accepted_groups.select(
        "rule", "key", struct("match_precision", "match_rule").alias("match")
    )
    accepted_rules = {rule for rule, *_, accepted in report_rows if accepted}
    match_keys = stage(
        _keys(_hash_match_fields(records, col(c.PATIENT_ID)), accepted_rules).select(
            c.PATIENT_ID, "rule", "key"
        )
    )
    group_members = stage(
        lookup_join(match_keys, stage(accepted_groups), ["rule", "key"])
    )
    fuzzy_links = star_edges(
        group_members.withColumnRenamed(c.PATIENT_ID, "node"), ["rule", "key"]
    )
    components = connected_components(
        fuzzy_links.select("node", "other").union(identifier_links)
    )
    return (
        assign_person_ids(records.select(c.PATIENT_ID, "paper_person_id"), components)
        .join(
            group_members.groupBy(c.PATIENT_ID).agg(F.max("match").alias("best")),
            c.PATIENT_ID,
            "left",
        )
        .select(
            c.PATIENT_ID,
            "person_id",
            "record_count",
            "paper_person_id",
            "best.match_rule",
            "best.match_precision",
        )
    )


def estimate_precision(
    match_counts: Mapping[MatchStratum, MatchCounts],
) -> dict[MatchStratum, float]:
    """Estimate each stratum's precision: the fraction of its groups that are true matches.

    A pseudo-count of one false match guards against chance results in small samples. If it gives a higher estimate, a
    stratum instead uses the best weaker stratum (looser rule or more frequent values) as a prior, whose influence
    shrinks as the stratum's own sample grows.
    """
    strongest_counts = match_counts.get(MatchStratum(MATCH_RULES[-1], 0), MatchCounts())
    coverage = max(
        MIN_IDENTIFIER_COVERAGE,
        (strongest_counts.confirmed + 1) / (strongest_counts.total + 1),
    )
    precision: dict[MatchStratum, float] = {}
    for stratum in sorted(
        match_counts, key=lambda kind: sum(kind.rule) - kind.commonness
    ):
        prior = max(
            (
                estimate
                for other, estimate in precision.items()
                if _is_weaker_stratum(other, stratum)
            ),
            default=0.0,
        )
        total = match_counts[stratum].total
        estimated_matches = match_counts[stratum].confirmed / coverage
        smoothed_precision = (estimated_matches + INHERITED_SAMPLE_SIZE * prior) / (
            total + INHERITED_SAMPLE_SIZE
        )
        precision[stratum] = min(
            1.0, max(estimated_matches / (total + 1), smoothed_precision)
        )
    return precision


def _is_weaker_stratum(kind: MatchStratum, other: MatchStratum) -> bool:
    return kind.commonness >= other.commonness and all(
        level <= other_level for level, other_level in zip(kind.rule, other.rule)
    )


def _build_candidate_groups(records: DataFrame) -> DataFrame:
    """Return ``(rule, key, commonness, confirmed)`` for each candidate group.

    ``confirmed`` is null unless all members have identifiers.
    """
    levels = list(itertools.chain.from_iterable(MATCH_FIELDS))
    person_hash = when(col("has_papers"), xxhash64("paper_person_id")).alias("holder")
    hashed = _hash_match_fields(
        records, person_hash, col("namesakes"), xxhash64(c.PATIENT_ID).alias("record")
    )
    # Hashing reduces shuffle size. Nulls fall back to the record ID so that they do not match other records.
    level_hashes = {f"mark_{name}": F.hash(coalesce(name, "record")) for name in levels}
    agreement_mask = sum(
        when(F.min(hash_col) == F.max(hash_col), 2**bit).otherwise(0)
        for bit, hash_col in enumerate(level_hashes)
    )
    grouped = (
        _keys(hashed, range(len(MATCH_RULES)))
        .withColumns(level_hashes)
        .groupBy("rule", "key")
    )
    group_stats = grouped.agg(
        count("*").alias("records"),
        agreement_mask.alias("agrees_on"),
        F.max("namesakes").alias("namesakes"),
        when(count("holder") == count("*"), F.min("holder") == F.max("holder")).alias(
            "confirmed"
        ),
    )
    # Exclude groups that also agree on the next level of any field; they belong to that stricter rule.
    next_level_masks = [
        sum(
            2 ** levels.index(field[level])
            for field, level in zip(MATCH_FIELDS, rule)
            if level < len(field)
        )
        for rule in MATCH_RULES
    ]
    is_strictest_rule = (
        col("agrees_on").bitwiseAND(lit(next_level_masks)[col("rule")]) == 0
    )
    frequency_bucket = floor(
        log(float(FREQUENCY_BUCKET_STEP), greatest("records", "namesakes") - 0.5)
    ).cast("int")
    candidate_groups = group_stats.where((col("records") > 1) & is_strictest_rule)
    return candidate_groups.select(
        "rule", "key", frequency_bucket.alias("commonness"), "confirmed"
    )


def _prepare_linkage_records(
    dataset: Dataset, identifier_links: DataFrame
) -> DataFrame:
    """Normalize each registration's ``MATCH_FIELDS`` and add its identifier-based person ID.

    ``has_papers`` flags records with identifiers, and ``namesakes`` counts those with the same name and birth date.
    """

    def normalize_text(name: str) -> Column:
        return nullif(regexp_replace(lower(name), r"[^\p{L}\p{N}]", ""), lit(""))

    text_cols = ("first_name", "last_name", "maiden", "birthplace", "city")
    normalized_df = dataset.patients(c.PATIENT_ID, c.BIRTHDATE, *text_cols).withColumns(
        {
            c.BIRTHDATE: col(c.BIRTHDATE).cast("string"),
            **{name: normalize_text(name) for name in text_cols},
        }
    )
    name_ordered_df = normalize_name_order(
        stage(normalized_df.withColumn("first_as_written", col("first_name")))
    )
    birth_name_df = stage(
        name_ordered_df.withColumn("birth_name", coalesce("maiden", "last_name"))
    )
    canonical_df = canonicalize_spellings(
        birth_name_df, ["first_name", "last_name", "birth_name", "birthplace", "city"]
    )
    identity_hash = xxhash64("first_name", "last_name", c.BIRTHDATE)
    records = stage(
        canonical_df.withColumns(
            {"first_initial": left("first_name", lit(1)), "identity": identity_hash}
        )
    )

    identity_counts = records.groupBy("identity").agg(count("*").alias("namesakes"))
    identifier_flags = (
        extract_patient_identifiers(dataset)
        .select(c.PATIENT_ID)
        .distinct()
        .withColumn("has_papers", lit(True))
    )
    linked_df = assign_person_ids(
        lookup_join(records, identity_counts, ["identity"]), identifier_links
    )
    return linked_df.withColumnRenamed("person_id", "paper_person_id").join(
        identifier_flags, c.PATIENT_ID, "left"
    )


def _hash_match_fields(records: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Select ``passthrough_cols`` and a hash of each level in ``MATCH_FIELDS``, preserving nulls."""
    levels = itertools.chain.from_iterable(MATCH_FIELDS)
    hashes = (
        when(all_not_null(name), xxhash64(lit(name), name)).alias(name)
        for name in levels
    )
    return records.select(*passthrough_cols, *hashes)


def _keys(hashed: DataFrame, rule_numbers: Collection[int]) -> DataFrame:
    """Return one row per record and given rule, with the rule number and the hash of its required values as ``key``.

    Rules that require a missing value are skipped. A record with a unique key belongs to no group for that rule, and
    most such rows are pruned.
    """
    if not rule_numbers:
        return hashed.where(lit(False)).withColumns(
            {"rule": lit(0), "key": lit(0).cast("bigint")}
        )
    rules_by_level: dict[str, list[int]] = {}
    for number in sorted(rule_numbers):
        blocking_level = next(
            name
            for name in BLOCKING_LEVELS
            if name in _get_rule_levels(MATCH_RULES[number])
        )
        rules_by_level.setdefault(blocking_level, []).append(number)

    def build_key_array_sql(numbers: list[int]) -> str:
        return f"array({', '.join(' ^ '.join(_get_rule_levels(MATCH_RULES[number])) for number in numbers)})"

    rule_families = list(rules_by_level.values())
    when_clauses = " ".join(
        f"WHEN {family_index} THEN {build_key_array_sql(numbers)}"
        for family_index, numbers in enumerate(rule_families)
    )
    exploded_df = hashed.select(
        "*", posexplode(array(*rules_by_level)).alias("family", "block")
    ).where(all_not_null("block"))
    keyed_df = explode_blocking_keys(
        exploded_df, col("block"), expr(f"CASE family {when_clauses} END")
    )
    return keyed_df.select(
        *hashed.columns,
        lit(rule_families)[col("family")][col("position")].alias("rule"),
        "key",
    )


def _get_rule_levels(rule: MatchRule) -> list[str]:
    return [
        name for levels, level in zip(MATCH_FIELDS, rule) for name in levels[:level]
    ]


def _format_rule_name(rule: MatchRule) -> str:
    return "+".join(
        levels[level - 1] for levels, level in zip(MATCH_FIELDS, rule) if level
    )
