"""Licence detection by sentence matching.

Implements German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (ASE 2010). Sentences containing a legal keyword are normalised and mapped to known
sentence ids, and ordered rules are then matched against the id sequence. Detection is a single column
expression with no shuffle, and texts without a legal keyword incur only the keyword search.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from proxylake.llm.columns import bind, null_to_empty
from proxylake.llm.license_rules import (
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
    LicenseRule,
)
from proxylake.llm.tables import read_corpus, unnest_row, nest_row

# Notices are hard-wrapped, so a single newline is not a sentence boundary. Nor is the dot in "v." or "ver.".
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)(?=\s|$)|:(?=[ \t\r]*\n)|\n\W*?\n"
# SPDX tags in source files are rewritten as "licensed under ..." sentences before matching.
SPDX_TAG_PATTERN = r"spdx-license-identifier:([^\n]*)"
# Id for a sentence that refers to a licence but matches no known pattern.
UNKNOWN = "unknown"


def _has_legal_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LEGAL_KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(sentence, r"[^a-z0-9.]+|(?<!\d)\.|\.(?!\d)", " ")
    return replace(
        trim(regexp_replace(cleaned, " {2,}", " ")), lit("licence"), lit("license")
    )


def _classify_sentence(sentence: Column) -> Column:
    matches = (
        when(sentence.rlike(pattern), sentence_id)
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    )
    return coalesce(
        *matches,
        when(sentence.rlike(r"\blicensed under\b|\bunder .{0,80}\blicense\b"), UNKNOWN),
    )


def extract_sentence_ids(text: Column | str) -> Column:
    """Return the ids of the licence sentences in ``text``, in order of appearance."""

    def extract_ids(lowercased: Column) -> Column:
        sentences = split(
            regexp_replace(lowercased, SPDX_TAG_PATTERN, ". licensed under $1. "),
            SENTENCE_END_PATTERN,
        )
        ids = transform(
            F.filter(sentences, _has_legal_keyword),
            lambda sentence: bind(_normalize_sentence(sentence), _classify_sentence),
        )
        return when(_has_legal_keyword(lowercased), array_compact(ids)).otherwise(
            array()
        )

    return bind(lower(null_to_empty(text)), extract_ids)


def _build_sequence_pattern(rule: LicenseRule) -> str:
    """Convert ``rule`` to a regex over sentence ids serialised as ``<id1><id2>``."""
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences
    )


def _apply_rules(ids: Column) -> Column:
    """Return the indices of the matching rules. Each rule sees only the sentences not consumed by earlier rules."""

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        remaining = regexp_replace(
            acc["rest"],
            lit([_build_sequence_pattern(rule) for rule in RULES])[rule_index],
            lit("|"),
        )

        def record_match(new_sequence: Column) -> Column:
            updated = struct(
                new_sequence.alias("rest"),
                array_append(acc["fitted"], rule_index).alias("fitted"),
            )
            return when(new_sequence == acc["rest"], acc).otherwise(updated)

        last_sentence = lit([f"<{rule.sentences[-1]}>" for rule in RULES])[rule_index]
        return when(
            acc["rest"].contains(last_sentence), bind(remaining, record_match)
        ).otherwise(acc)

    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    initial = struct(sequence.alias("rest"), array().cast("array<int>").alias("fitted"))
    matched_rules = aggregate(lit(list(range(len(RULES)))), initial, apply_rule)[
        "fitted"
    ]
    return when(size(ids) > 0, matched_rules).otherwise(array())


def _resolve_licenses(ids: Column) -> Column:
    def build_result(rule_indices: Column) -> Column:
        license_names = transform(
            rule_indices, lambda index: lit([rule.license for rule in RULES])[index]
        )
        usage_ranks = transform(
            rule_indices,
            lambda index: lit([USAGE_CATEGORIES.index(rule.usage) for rule in RULES])[
                index
            ],
        )
        usage = when(
            size(rule_indices) > 0, lit(list(USAGE_CATEGORIES))[array_max(usage_ranks)]
        )
        return struct(
            sort_array(array_distinct(license_names)).alias("licenses"),
            usage.when(size(ids) > 0, UNKNOWN).otherwise("unlicensed").alias("usage"),
            ids.alias("sentence_ids"),
        )

    return bind(_apply_rules(ids), build_result)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each full ``text``, adding its sorted ``licenses``, their ``usage`` and the matched ``sentence_ids``.

    ``usage`` is the most restrictive category among the licences. If none is detected, it is ``unknown`` when
    a sentence refers to a licence and ``unlicensed`` otherwise, including for null or empty text. Passing
    mentions and negated grants are ignored, and repeated grants are deduplicated. All rows are preserved,
    including duplicates, and the three output columns overwrite existing columns of the same names.
    """
    scanned = nest_row(
        docs, inline(array(bind(extract_sentence_ids("text"), _resolve_licenses)))
    )
    return unnest_row(scanned, **{name: col(name) for name in scanned.columns[1:]})


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licences, usage category and matched sentence ids for every document."""
    return scan_licenses(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "usage",
        array_join("sentence_ids", " ").alias("sentence_ids"),
    )
