"""Licence detection by TF-IDF cosine and directory inheritance, using only DataFrame functions."""

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    create_map,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from clickloom import storage
from clickloom.functions.constants import create_small_df
from clickloom.llm.joins import GROUP_SIZE, salted_join
from clickloom.llm.license_templates import ALL_RIGHTS_RESERVED, STANDARD_TEMPLATES

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

# Regexes for a term and for a licence file name. Both expect lower-case text.
TERM_PATTERN = r"[0-9]+(?:\.[0-9]+)*|[a-z]+"
LICENSE_FILE_PATTERN = (
    r"^(?:(?:un)?licen[cs]e|copying)(?:[-_][a-z0-9.-]+|\.(?:txt|md|rst|lesser|lib))?$"
)

_PARAGRAPH_BREAK = r"(?i)\n[^a-z0-9\n]*\n"
_SENTENCE_BREAK = r"(?i)\n|(?<=[a-z0-9]{2}[.!?]|\.[0-9]\.) "

_DECIMALS = 9

# The maximum of (1 + ln n)^2 / n, used to bound a term's squared weight by its occurrence count.
_SQUARED_WEIGHT_PER_OCCURRENCE = 4 / math.e


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each (doc_id, path, text) row.

    Returns (doc_id, path, license, similarity, origin, license_path).

    Every paragraph and sentence, anywhere in a file, is a candidate header; a licence file is also
    matched as a whole. The (licence id, text) template with the highest cosine similarity to any
    candidate determines the licence, if it reaches ``min_similarity``. Ties are broken by licence
    id, and any licence takes precedence over a bare "All rights reserved". Matching ignores case
    unless an acronym is the only term a header shares with the templates: "MIT" then matches, and
    the German "Mit" does not.

    ``origin`` is ``header`` or ``license_file`` for a file's own licence. Otherwise it is
    ``inherited`` from the best licence file, ``license_path``, in the nearest enclosing directory
    that has one. A licence file that matches no template is reported and inherited as NOASSERTION.
    If a file has neither its own nor an inherited licence, the last four columns are null.

    Paths are split on slashes and should begin with their repository. A null or empty text has no
    header, and a null path inherits nothing. Each row is scored separately, so ids may be null or
    duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    folders = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    is_license_file = lower(try_element_at(segments, lit(-1))).rlike(
        LICENSE_FILE_PATTERN
    )
    parsed_df = files_df.select(
        "doc_id",
        "path",
        folders.alias("folders"),
        is_license_file.eqNullSafe(True).alias("is_license_file"),
        "text",
    )
    indexed_df = parsed_df.withColumn("row", monotonically_increasing_id())
    passages = _extract_candidate_passages(templates, min_similarity)
    candidates_df = storage.stage(
        indexed_df.withColumn("passages", passages).drop("text")
    )

    matches_df = _find_best_matches(candidates_df, templates, min_similarity)
    direct_license = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    joined_df = candidates_df.drop("passages").join(matches_df, "row", "left")
    classified_df = storage.stage(joined_df.withColumn("license", direct_license))
    resolved_df = salted_join(
        classified_df,
        _resolve_inherited_licenses(classified_df),
        ["folders"],
        "row",
        "left",
    )

    origin = when(col("is_license_file"), "license_file").otherwise("header")
    license_match = when(isnotnull("license"), _license_match_struct(origin)).otherwise(
        col("inherited")
    )
    return resolved_df.withColumn("found", license_match).select(
        "doc_id", "path", "found.*"
    )


def _license_match_struct(origin: Column) -> Column:
    license_path = col("path").alias("license_path")
    return struct("license", "similarity", origin.alias("origin"), license_path)


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _extract_candidate_passages(
    templates: Sequence[tuple[str, str]], min_similarity: float
) -> Column:
    """Extract a file's distinct passages, pruning those that cannot reach ``min_similarity``.

    Out-of-vocabulary terms add to a passage's norm but not to its dot products. The squared cosine
    is therefore at most the in-vocabulary share of the squared norm, which is upper-bounded here.
    """
    idfs, _, oov_idf = _vectorize_templates(templates)
    # Map lookups are linear scans, so put the most frequent terms first.
    idfs = dict(sorted(idfs, key=lambda entry: entry[1]))
    entries = [
        (term, _SQUARED_WEIGHT_PER_OCCURRENCE * idf**2) for term, idf in idfs.items()
    ]
    squared_weights = create_map(*[lit(x) for pair in entries for x in pair]).cast(
        "map<string,double>"
    )
    squared_threshold = max(min_similarity - 10**-_DECIMALS, 0) ** 2

    def may_match(terms: Column) -> Column:
        known_terms = F.filter(terms, lambda term: term.isin(*idfs))
        oov_terms = array_distinct(F.filter(terms, lambda term: ~term.isin(*idfs)))
        upper_bound = aggregate(
            known_terms, lit(0.0), lambda acc, term: acc + squared_weights[term]
        )
        return (
            upper_bound * (1 - squared_threshold)
            > size(oov_terms) * oov_idf**2 * squared_threshold
        )

    def prune_passages(passages: Column) -> Column:
        # Wrap the terms in a single-element array so each passage is tokenized only once.
        return F.filter(
            passages, lambda passage: exists(array(_tokenize(passage)), may_match)
        )

    def is_false_acronym_match(passage: Column) -> Column:
        known_terms = F.filter(_tokenize(passage), lambda term: term.isin(*idfs))
        shared_terms = upper(array_join(array_distinct(known_terms), " "))
        return shared_terms.isin(_extract_acronyms(templates)) & ~passage.contains(
            shared_terms
        )

    text = col("text")
    all_passages = array_union(
        split(text, _PARAGRAPH_BREAK), split(text, _SENTENCE_BREAK)
    )
    headers = F.filter(
        prune_passages(all_passages), lambda passage: ~is_false_acronym_match(passage)
    )
    full_text = when(col("is_license_file"), array(text)).otherwise(array())
    return array_union(headers, full_text)


def _extract_acronyms(templates: Sequence[tuple[str, str]]) -> list[str]:
    """Return the words that appear only in upper case in the templates."""
    words = {word for _, text in templates for word in re.findall("[A-Za-z]+", text)}
    non_acronyms = {word.upper() for word in words if not word.isupper()}
    return sorted({word.upper() for word in words} - non_acronyms)


def _vectorize_templates(
    templates: Sequence[tuple[str, str]],
) -> tuple[list, list, float]:
    """Compute L2-normalized TF-IDF vectors for the templates.

    Returns (term, idf) rows, (term, template, license, share) vector entries, and the IDF of an
    out-of-vocabulary term.
    """
    term_counts = [
        Counter(re.findall(TERM_PATTERN, text.lower())) for _, text in templates
    ]
    doc_freq = Counter(term for terms in term_counts for term in terms)

    def idf(term: str | None) -> float:
        return 1 + math.log((1 + len(templates)) / (1 + doc_freq[term]))

    entries = []
    for template_id, ((license_id, _), terms) in enumerate(
        zip(templates, term_counts, strict=True)
    ):
        vector = {
            term: (1 + math.log(count)) * idf(term) for term, count in terms.items()
        }
        norm = math.hypot(*vector.values())
        entries += [
            (term, template_id, license_id, weight / norm)
            for term, weight in vector.items()
        ]
    return [(term, idf(term)) for term in doc_freq], entries, idf(None)


def _find_best_matches(
    df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each row's best (row, license, similarity), joining passages to templates by term."""
    spark = df.sparkSession
    idfs, entries, oov_idf = _vectorize_templates(templates)
    idfs = create_small_df(spark, idfs, "term string, idf double")
    entries = create_small_df(
        spark, entries, "term string, template int, license string, share double"
    )

    passages_df = df.select("row", posexplode("passages").alias("passage", "text"))
    passages_df = passages_df.repartition("row")
    terms = explode(_tokenize("text")).alias("term")
    counts_df = (
        passages_df.select("row", "passage", terms)
        .groupBy("row", "passage", "term")
        .count()
    )
    weight = (1 + log("count")) * coalesce("idf", lit(oov_idf))
    vectors_df = counts_df.join(broadcast(idfs), "term", "left").withColumn(
        "weight", weight
    )

    norms_df = vectors_df.groupBy("row", "passage").agg(
        expr("sqrt(sum(weight * weight)) AS norm")
    )
    dot_products_df = (
        vectors_df.join(broadcast(entries), "term")
        .groupBy("row", "passage", "template", "license")
        .agg(expr("sum(weight * share) AS product"))
    )
    # Round away floating-point noise that depends on summation order.
    cosine = F.round(col("product") / col("norm"), _DECIMALS)
    scored_df = dot_products_df.join(norms_df, ["row", "passage"]).withColumn(
        "similarity", cosine
    )
    best_match = min_by(struct("license", "similarity"), _match_sort_key()).alias(
        "best"
    )
    matches_df = scored_df.filter(col("similarity") >= min_similarity)
    return matches_df.groupBy("row").agg(best_match).select("row", "best.*")


def _match_sort_key(*tiebreakers: str) -> Column:
    license_id = col("license")
    fallback_flags = (license_id == UNRECOGNISED, license_id == ALL_RIGHTS_RESERVED)
    return struct(*fallback_flags, -col("similarity"), license_id, *tiebreakers)


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Return each directory's file count and the nearest licence at or above it."""
    best_match = min_by(
        _license_match_struct(lit("inherited")), _match_sort_key("path")
    ).alias("inherited")
    licenses_df = (
        files_df.filter("is_license_file")
        .groupBy(col("folders").alias("ancestor"))
        .agg(best_match)
    )
    with_path_df = files_df.dropna(subset="folders")
    directories_df = with_path_df.groupBy("folders").agg(F.count("*").alias(GROUP_SIZE))
    depths = sequence(lit(0), size("folders"))
    ancestors = explode(transform(depths, lambda depth: F.slice("folders", 1, depth)))
    ancestors_df = directories_df.withColumn("ancestor", ancestors)
    joined_df = salted_join(ancestors_df, licenses_df, ["ancestor"], "folders", "left")
    nearest_license = max_by(
        "inherited", when(isnotnull("inherited"), size("ancestor"))
    )
    return storage.stage(
        joined_df.groupBy("folders", GROUP_SIZE).agg(nearest_license.alias("inherited"))
    )
