"""Deduplicate lines across documents, such as menus and licence notices, using only Spark SQL functions.

Lines are shuffled as 128-bit hashes. The hashes are range-partitioned and sorted by document and position, so a single
streaming pass sees each line's first occurrence before its duplicates. Only a small bitmap per document is joined back,
never the text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    flatten,
    floor,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from wardline.llm.corpus import (
    ROW_KEY,
    attach,
    select_keyed_text,
    staged,
    text_or_empty,
)
from wardline.sources.scratch import stage

WORD_BITS = 64
# Maximum number of hot lines to salt across partitions. Any other line makes up under about 1/MAX_HOT_LINES of all lines.
MAX_HOT_LINES = 100_000

_HASH_COLUMNS = ["high", "low"]


def dedup_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Add ``kept_text`` (the text without duplicate lines), ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds; a null or empty text counts as one empty line. Comparison ignores ASCII case and
    leading and trailing ASCII whitespace. A line of at least ``min_length`` characters is kept only in the smallest
    ``doc_id`` containing it, which retains all its occurrences. If every line is dropped, ``kept_text`` is empty.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. Null ids sort last. Other
    columns are preserved, and empty input produces empty output.
    """
    lines = split(text_or_empty(), "\n")

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        bitmap = annotation["keep"]
        return {
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": coalesce(annotation["n_dropped"], lit(0)),
            "kept_text": when(bitmap.isNull(), text_or_empty()).otherwise(
                _filter_lines_by_bitmap(lines, bitmap)
            ),
        }

    return attach(
        docs,
        keep_bitmaps(docs, min_length),
        lambda annotation: annotation,
        build_output_columns,
    )


@staged
def keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``ROW_KEY``, ``n_dropped`` and the ``keep`` bitmap for each row with at least one dropped line.

    Line i is kept if bit ``i % 64`` of ``keep[i // 64]`` is set. Bitmap words with all bits set are omitted from the map.
    """
    hashes = stage(_hash_lines(docs, min_length))
    # Salt hot lines by document so they can span range partitions. Their first document comes from a lookup instead.
    salt = when(col("hot_owner").isNotNull(), col("doc")).otherwise(0)
    salted_hashes = hashes.join(
        broadcast(_find_hot_line_first_docs(hashes)), _HASH_COLUMNS, "left"
    ).withColumn("lane", salt)
    running_window = (
        Window.partitionBy(*_HASH_COLUMNS, "lane")
        .orderBy("doc", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicates = (
        salted_hashes.repartitionByRange(*_HASH_COLUMNS, "lane")
        .sortWithinPartitions(*_HASH_COLUMNS, "lane", "doc", "position")
        .withColumn("owner", coalesce("hot_owner", first("doc").over(running_window)))
        .where("doc != owner")
    )
    bitmap_words = duplicates.groupBy(
        *ROW_KEY, expr(f"int(position div {WORD_BITS})").alias("word")
    ).agg(bit_or(expr(f"shiftleft(1L, position % {WORD_BITS})")).alias("dropped"))
    return bitmap_words.groupBy(*ROW_KEY).agg(
        F.sum(bit_count("dropped")).alias("n_dropped"),
        map_from_entries(collect_list(struct("word", bitwise_not("dropped")))).alias(
            "keep"
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_text(docs).select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    # lower() also lowercases non-ASCII letters, but on pure ASCII it matches translate() and is much faster.
    lowercased = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = trimmed.where(length("line") >= min_length).withColumn(
        "line", lowercased
    )
    return normalized.withColumns(
        {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    ).drop("line")


def _find_hot_line_first_docs(hashes: DataFrame) -> DataFrame:
    """Return the first document for each of the most frequent lines. Sampling them affects only partition balance."""
    sampled = hashes.where(pmod(xxhash64("doc", "position"), lit(64)) == 0)
    hot_lines = (
        sampled.groupBy(*_HASH_COLUMNS)
        .count()
        .where("count > 2")
        .orderBy(desc("count"), *_HASH_COLUMNS)
        .limit(MAX_HOT_LINES)
    )
    occurrences = hashes.join(broadcast(hot_lines), _HASH_COLUMNS, "left_semi")
    return occurrences.groupBy(*_HASH_COLUMNS).agg(F.min("doc").alias("hot_owner"))


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    word_indices = sequence(lit(0), floor((size(lines) - 1) / WORD_BITS).cast("int"))
    bitmap_words = transform(
        word_indices, lambda index: coalesce(try_element_at(bitmap, index), lit(-1))
    )
    bit_positions = sequence(lit(0), lit(WORD_BITS - 1))
    keep_mask = flatten(
        transform(
            bitmap_words,
            lambda word: transform(bit_positions, lambda bit: bit_get(word, bit) == 1),
        )
    )
    return array_join(
        zip_with(lines, keep_mask, lambda line, keep: when(keep, line)), "\n"
    )
