"""Licence detection by hashing normalised text, using only DataFrame operations.

Case, punctuation, line wrapping, comment markers, list numbers, copyright lines and spelling variants
do not affect a licence's meaning, so they are normalised before hashing. Digests must then match
exactly: a licence with a changed word, or a passing mention of a licence, never matches.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ridecast.llm.known_licences import CATEGORIES, RESERVATION, RESERVED
from ridecast.llm.tables import row_key
from ridecast.session import materialize

# Substring replacements that normalise spelling variants, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "holder": "owner",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]"
_COPYRIGHT_LINE = rf"^{_NOT_ALPHANUMERIC}*?(copyright:?\s*(\(c\)|©|\d{{4}}|[\[<{{])|©|\(c\)\s*\d{{4}})"
_LIST_NUMBER = rf"^{_NOT_ALPHANUMERIC}*+(\d{{1,2}}|[a-z])[.)]\s+(?=\S)"
_CANONICAL_RIGHTS_RESERVED = re.sub(r"\W", "", RESERVATION.lower())


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``known_licences``.

    ``known_licences`` has ``licence``, ``category`` and ``text`` columns. Returns one row per input row with
    ``doc_id``, ``digest`` (of the canonical text), ``is_licence_text`` (whether the full text matches),
    ``licences`` (all matches, sorted) and ``category`` (the most restrictive one matched). Any licence takes
    precedence over a bare "All rights reserved". Texts are never shuffled, and Spark broadcasts the known
    digests if their materialized size is small enough.

    Null and empty texts get the digest of the empty string, no licences and a null category; in the catalogue
    they are ignored. Long texts are not truncated. A text listed under several licences matches all of them.
    Null and duplicate ids are allowed, and duplicate rows are preserved. Other columns are ignored.
    An empty catalogue matches nothing, and an empty input returns no rows.
    """
    known_digests = materialize(
        known_licences.select(
            "licence",
            "category",
            _join_canonical_lines(_canonical_lines()).alias("canonical"),
        )
        .filter("canonical != '' AND licence IS NOT NULL")
        .select(sha2("canonical", 256).alias("digest"), "licence", "category")
        .distinct()
    )
    lines = docs.select(row_key(), _canonical_lines().alias("lines"))
    unit_digests = lines.select(
        "row_key", posexplode(_unit_digests(col("lines"))).alias("unit", "digest")
    )
    is_full_text = col("unit") == 0
    is_match = col("licence").isNotNull()
    category_rank = when(
        col("licence") != RESERVED,
        array_position(lit(list(CATEGORIES)), col("category")),
    )
    return (
        unit_digests.join(known_digests, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("row_key", "licence", "category")
        .agg(
            count_if(is_full_text).alias("copies"),
            F.max(when(is_full_text, col("digest"))).alias("digest"),
        )
        .groupBy("row_key")
        .agg(
            F.max("copies").alias("copies"),
            F.max("digest").alias("digest"),
            bool_or((col("copies") > 0) & is_match).alias("is_licence_text"),
            sort_array(collect_set("licence")).alias("licences"),
            max_by("category", struct(category_rank, "category")).alias("category"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("row_key.doc_id", "digest", "is_licence_text", "licences", "category")
    )


def _canonical_lines() -> Column:
    """Normalise each line of ``text`` to letters and digits. Copyright lines keep only their rights-reserved notice, if any."""

    def normalise_line(line: Column) -> Column:
        cleaned = regexp_replace(line, _LIST_NUMBER, "")
        for variant, standard in EQUIVALENT_SPELLINGS.items():
            cleaned = replace(cleaned, lit(variant), lit(standard))
        rights_reserved = when(
            line.contains(RESERVATION.lower()), _CANONICAL_RIGHTS_RESERVED
        ).otherwise("")
        alphanumeric = regexp_replace(
            replace(cleaned, lit(" ")), f"{_NOT_ALPHANUMERIC}+", ""
        )
        return when(line.rlike(_COPYRIGHT_LINE), rights_reserved).otherwise(
            alphanumeric
        )

    return transform(split(lower(coalesce("text", lit(""))), "\n"), normalise_line)


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate lines into the canonical text, dropping the rights-reserved notice unless it is the only content."""
    has_other_content = exists(
        lines, lambda line: ~line.isin("", _CANONICAL_RIGHTS_RESERVED)
    )
    return array_join(
        when(
            has_other_content, array_remove(lines, _CANONICAL_RIGHTS_RESERVED)
        ).otherwise(array_distinct(lines)),
        "",
    )


def _unit_digests(lines: Column) -> Column:
    """Return the digests of the full text, each paragraph (if there are several) and each line, in that order."""
    lines_with_breaks = transform(
        lines, lambda line: when(line == "", "\n").otherwise(line)
    )
    paragraphs = when(
        array_contains(lines, ""), split(_join_canonical_lines(lines_with_breaks), "\n")
    ).otherwise(array())
    segments = array_remove(concat(paragraphs, lines), "")
    return transform(
        concat(array(_join_canonical_lines(lines)), segments),
        lambda unit: sha2(unit, 256),
    )
