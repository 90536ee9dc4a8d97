"""Document quality rules and host-level blocking.

If most of a host's documents are low quality, its other documents are rejected too. Raw failure rates could block
a host based on a single page, so each rate is shrunk towards a beta prior fitted to all hosts. Only built-in
DataFrame functions are used, and only a few metrics per document are stored or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sqrt,
    trim,
    when,
)

from tillwatch.llm.corpus import deduplicate_by_id, coalesce_to_empty
from tillwatch.llm.text_statistics import base_counts, compute_text_metrics
from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import materialize

UNKNOWN_HOST = ""

# Cap each host's weight (in documents) when fitting the prior, so that the largest host does not dominate.
MAX_HOST_WEIGHT = 100
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality and for the per-host failure rate.

    ``certainty`` is the number of posterior standard deviations by which a host must exceed its threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_lines_per_100_words: int = 5
    max_mean_word_chars: int = 20
    max_host_failure_rate: float = 0.5
    certainty: float = 2.0

    def base_failed(self) -> Column:
        """Flag documents that are too short or too repetitive to keep, regardless of host."""
        word_count = col("n_words")
        return (word_count < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * word_count
        )

    def any_failed(self) -> Column:
        """Flag documents that fail any rule. These count towards the host's failure rate."""
        word_count = col("n_words")
        char_count = col("word_chars")
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbol_percent * char_count)
            | (100 * col("n_dup_lines") > self.max_dup_lines_per_100_words * word_count)
            | (char_count > self.max_mean_word_chars * word_count)
        )


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, given by its mean and its effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit the prior by the weighted method of moments, correcting for sampling variance (Kleinman, JASA 1973)."""
        n_docs = col("group_size")
        weight = least(n_docs, lit(MAX_HOST_WEIGHT)).cast("double")
        rate = col("failures") / n_docs
        terms = [
            weight,
            weight**2,
            weight * rate,
            weight * rate**2,
            weight / n_docs,
            weight**2 / n_docs,
        ]
        sum_w, sum_w2, sum_w_rate, sum_w_rate2, sum_w_over_n, sum_w2_over_n = (
            host_stats.agg(*map(F.sum, terms)).first()
        )
        if not sum_w:
            return cls(0.0, MAX_PRIOR_STRENGTH)

        mean = sum_w_rate / sum_w
        sampling_sum_sq = mean * (1 - mean) * (sum_w_over_n - sum_w2_over_n / sum_w)
        excess_sum_sq = sum_w_rate2 - sum_w_rate * mean - sampling_sum_sq
        max_excess = mean * (1 - mean) * (sum_w - sum_w2 / sum_w) - sampling_sum_sq
        strength = (
            max_excess / excess_sum_sq - 1
            if min(excess_sum_sq, max_excess) > 1e-9
            else MAX_PRIOR_STRENGTH
        )
        return cls(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))


def extract_host(source: Column) -> Column:
    """Extract the URL's host, falling back to the source itself, then lowercase it and strip a leading ``www.``."""
    host = regexp_extract(
        source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)", 1
    )
    return regexp_replace(
        lower(when(host != "", host).otherwise(trim(source))), r"^www\.", ""
    )


def evaluate_hosts(
    flagged_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``any_failed`` by ``host`` into ``group_size``, ``failures``, ``host_rate`` and ``host_blocked``.

    ``host_rate`` is the posterior mean failure rate. A host is blocked when the rate's lower bound exceeds both
    the threshold and the prior mean, so a single-host corpus is never blocked entirely.
    """
    host_stats = group_totals(flagged_df, "host", failures=count_if("any_failed"))
    is_known_host = col("host") != UNKNOWN_HOST
    prior = BetaPrior.fit(host_stats.filter(is_known_host))
    posterior_strength = col("group_size") + prior.strength
    rate = (col("failures") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - thresholds.certainty * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = is_known_host & (
        lower_bound > max(thresholds.max_host_failure_rate, prior.mean)
    )
    return host_stats.withColumns({"host_rate": rate, "host_blocked": is_blocked})


def evaluate_documents(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Return each document's base counts, its ``base_failed`` and ``kept`` flags, and its host's evaluation.

    A document is kept unless it fails a base rule or its host is blocked. ``source_col`` names a column of URLs
    or host names. A null text has no words and fails. Documents without a source are evaluated on their text
    alone. Input is deduplicated with ``deduplicate_by_id`` and other columns are ignored. Empty input produces
    an empty result.
    """
    texts = deduplicate_by_id(
        documents.select(
            "doc_id",
            coalesce_to_empty("text").alias("text"),
            coalesce_to_empty(source_col).alias("source"),
        )
    )
    metrics_df = texts.select(
        "doc_id",
        compute_text_metrics(col("text"), base_counts),
        extract_host(col("source")).alias("host"),
    )
    flagged_df = materialize(metrics_df).withColumns(
        {"base_failed": thresholds.base_failed(), "any_failed": thresholds.any_failed()}
    )
    return salted_join(
        flagged_df, evaluate_hosts(flagged_df, thresholds), "host", ["doc_id"]
    ).select(
        *metrics_df.drop("host").columns,
        "base_failed",
        (~col("base_failed") & ~col("host_blocked")).alias("kept"),
        "any_failed",
        "host",
        "host_rate",
        "host_blocked",
    )
