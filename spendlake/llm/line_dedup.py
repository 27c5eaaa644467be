"""Boilerplate removal: drop lines that appear on many distinct sites.

Lines are counted by distinct site, not by total occurrences. A HyperLogLog sketch per line
estimates this count in bounded memory and is aggregated map-side, so neither a very common line nor
a site that makes up a third of the corpus causes skew. Lines whose estimate is too close to the
threshold to be reliable are counted exactly. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.frames import document_key
from spendlake.llm.words import WHITE_SPACE
from spendlake.operators.joins import broadcast_if_small
from spendlake.sources.scratch import materialize

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold fall back to an exact count.
_ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from `text`, keeping all rows.

    Adds or replaces `lines_removed`; other columns are unchanged. Lines are split on line feeds,
    may be any length, and are compared by 64-bit hash after trimming whitespace. Blank lines are
    kept. A text mirrored on many sites is entirely boilerplate, so every copy is emptied. Set
    `spare_mirrors` to leave such texts intact so that document deduplication can keep one copy.

    Null and empty texts are unchanged. Rows with a null site count as a single site. Rows with null
    or duplicate ids are each cleaned based on their own text. Empty input produces no rows.
    """
    occurrences = materialize(extract_line_occurrences(docs, site_col))
    boilerplate = materialize(find_frequent_lines(occurrences, min_sites, sketch_bits))
    # Materialize because Spark's skew join handling applies to tables but not after an aggregate.
    removals = materialize(
        occurrences.join(
            broadcast_if_small(boilerplate.select("line_hash")),
            "line_hash",
            "left_semi",
        )
        .groupBy("doc_key")
        .agg(F.collect_set("line_number").alias("line_numbers"))
    )
    lines_to_drop = removals["line_numbers"]
    # Bind the lines through a one-element array so the text is split once, not once per line.
    cleaned_text = F.transform(
        F.array(_lines(docs)), lambda lines: _drop_lines(lines, lines_to_drop)
    )[0]
    should_clean = (
        lines_to_drop.isNotNull() & (_trim_whitespace(cleaned_text) != "")
        if spare_mirrors
        else lines_to_drop.isNotNull()
    )
    updated_columns = {
        "text": F.when(should_clean, cleaned_text).otherwise(docs["text"]),
        "lines_removed": F.when(should_clean, F.array_size(lines_to_drop))
        .otherwise(0)
        .cast("bigint"),
    }
    joined = docs.join(removals, document_key(docs) == removals["doc_key"], "left")
    return joined.withColumns(updated_columns).drop(removals["doc_key"], lines_to_drop)


def extract_line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return `doc_key`, `site_hash`, `line_number` and `line_hash` for each non-blank line."""
    keyed = docs.select(
        document_key(docs).alias("doc_key"),
        F.xxhash64(docs[site_col]).alias("site_hash"),
        _lines(docs).alias("lines"),
    )
    numbered_lines = F.posexplode_outer("lines").alias("line_number", "line")
    trimmed = _trim_whitespace(F.col("line"))
    return (
        keyed.select("doc_key", "site_hash", numbered_lines)
        .filter(trimmed != "")
        .select(
            "doc_key",
            "site_hash",
            "line_number",
            F.xxhash64(trimmed).alias("line_hash"),
        )
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return `line_hash`, `sites` and `is_exact` for lines found on at least `min_sites` sites.

    `is_exact` is false when `sites` is an estimate. Each sketch has at most `2 ** sketch_bits`
    registers; smaller sketches require exact counts for more lines.
    """
    margin = 1 + _ERROR_MARGIN_SIGMAS * 1.04 / 2 ** (sketch_bits / 2)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits))
    candidates = materialize(
        occurrences.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter(F.col("sites") >= min_sites / margin - 1)
    )
    exceeds_margin = F.col("sites") > min_sites * margin + 1
    borderline_lines = broadcast_if_small(
        candidates.filter(~exceeds_margin).select("line_hash")
    )
    exact_counts = (
        occurrences.join(borderline_lines, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site_hash").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    approx_counts = candidates.filter(exceeds_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def _lines(docs: DataFrame) -> Column:
    return F.split(docs["text"], "\n")


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE.decode()))


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers
    )
    return F.array_join(
        F.transform(keep_indices, lambda index: F.get(lines, index)), "\n"
    )
