"""Rule-based URL filtering, falling back to the likelihood ratio of two character n-gram models."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from clickloom import storage
from clickloom.functions.constants import struct_array_literal
from clickloom.functions.keys import unique_column_name
from clickloom.llm.joins import GROUP_SIZE, salted_join
from clickloom.llm.markov import MarkovPair, count_ngrams

ALLOW, BLOCK = "allow", "block"

NGRAM_ORDER = 5
CALIBRATION_FOLDS = 5

# Smoothing bounds the log ratios, which also bounds the size of their histogram.
BINS_PER_NAT = 256


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, with an isotonic calibration curve."""

    models: MarkovPair
    ratios: Sequence[float] = (0.0,)
    probabilities: Sequence[float] = (0.5,)

    @classmethod
    def fit(cls, examples: DataFrame, order: int = NGRAM_ORDER) -> "UrlModel":
        """Fit on all (url, rejected) rows with a non-null label, including duplicates.

        80% of the URLs are used for n-gram counts and the rest are held out for calibration. If
        either class is missing from the training split, every probability is 0.5.
        """
        labelled = examples.select("url", "rejected").dropna(subset="rejected")
        is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
        train = labelled.filter(~is_holdout).select(col("rejected").cast("int"), "url")
        models = MarkovPair.from_counts(
            count_ngrams(train.toDF("group", "text"), order), order
        )
        if not models.has_both_groups():
            return cls(models)

        ratio_bin = F.round(col("log_ratio") * BINS_PER_NAT) / BINS_PER_NAT
        with storage.short_lived_stages():
            bins = cls(models).score(labelled.filter(is_holdout)).groupBy(ratio_bin)
            histogram = sorted(bins.agg(count_if("rejected"), F.count("*")).collect())
        return cls(models, *_fit_isotonic_regression(histogram))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and the calibrated ``block_probability`` for each row's ``url``.

        The ratio is the log likelihood under the rejected model minus that under the accepted
        model, normalised by URL length. A null URL is scored as an empty string.
        """
        curve = self.ratios, self.probabilities

        @arrow_udf("double")
        def calibrate(ratios: pa.Array) -> pa.Array:
            return pa.array(np.interp(ratios.to_numpy(), *curve))

        url_col = unique_column_name(df, "url")
        ratio_col = unique_column_name(df, "log_ratio")
        keyed = df.withColumn(url_col, coalesce("url", lit("")))
        urls = keyed.groupBy(col(url_col).alias("text")).agg(
            F.count("*").alias(GROUP_SIZE)
        )
        urls = self.models.log_ratios(urls).withColumnsRenamed(
            {"text": url_col, "log_ratio": ratio_col}
        )
        ratios = urls.drop(GROUP_SIZE)
        scored = salted_join(
            keyed, ratios, [url_col], spark_partition_id(), "left", sizes=urls
        )
        score_cols = {
            "log_ratio": col(ratio_col),
            "block_probability": calibrate(ratio_col),
        }
        return scored.withColumns(score_cols).drop(url_col, ratio_col)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. If the URL is null or has no
    ``://``, host and path are empty. The longest matching rule applies, with ties broken by list
    order. If none matches, rule and verdict are null. Intended for a short, hand-written rule list.
    """

    def extract_url_part(group: int) -> Column:
        return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)

    def matches_rule(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule.host))
        return in_domain & col("path").startswith(rule.path)

    host = translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = struct_array_literal(
        sorted_rules, "verdict string, host string, path string"
    )
    best = get(F.filter(rule_array, matches_rule), 0)
    parsed = pages.withColumns({"host": host, "path": extract_url_part(2)})
    return parsed.withColumns(
        {"rule": concat(best.host, best.path), "verdict": best.verdict}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign each row a ``verdict`` from its matching rule, falling back to the model.

    Unmatched rows are blocked if their probability exceeds ``threshold``. If ``model`` is omitted,
    one is trained on the rows that match a rule. The result has the columns of :func:`apply_rules`
    and :meth:`UrlModel.score`. URLs may be any length. Each row is classified individually, so
    duplicates are preserved and empty input produces empty output.
    """
    labelled = apply_rules(pages, rules)
    model = model or UrlModel.fit(
        labelled.withColumn("rejected", col("verdict") == BLOCK)
    )
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return model.score(labelled).withColumn("verdict", coalesce("verdict", prediction))


def _fit_isotonic_regression(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[list, list]:
    """Fit a calibration curve to (ratio, rejected, total) bins by pooling adjacent violators.

    Returns the ratios and their increasing rejection rates. If either class is missing, returns a
    default curve that classifies by the sign of the ratio.
    """
    pools = []
    for ratio, rejected, count in histogram:
        pool = np.array([ratio * count, rejected, count])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    if not 0 < sum(pool[1] for pool in pools) < sum(pool[2] for pool in pools):
        return [-1.0, 1.0], [0.0, 1.0]
    ratio_sums, rejections, counts = np.transpose(pools)
    return (ratio_sums / counts).tolist(), (rejections / counts).tolist()
