"""Document quality scoring with a sparse rule ensemble over text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, size

from tillwatch.llm.corpus import select_texts
from tillwatch.llm.rule_ensemble import Condition, RuleEnsemble, RuleSettings
from tillwatch.llm.text_statistics import (
    base_counts,
    count_matching_chars,
    compute_text_metrics,
    non_blank_lines,
)
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.operators.sampling import uniform
from tillwatch.runtime import broadcast_if_small, materialize
from tillwatch.sources.filesystem import HadoopPath

SAMPLE_ROWS = 30_000


@dataclass(frozen=True)
class QualityClassifier(PersistableModel):
    """Fitted quality rules, for training once and scoring unlabelled corpora. Persisted as human-readable JSON.

    Training, input handling and results are the same as for ``score_quality``.
    """

    rules: RuleEnsemble

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        settings: RuleSettings = RuleSettings(),
    ) -> Self:
        """Fit the rules, computing features for the labelled documents only."""
        labelled = documents.join(
            broadcast_if_small(labels.select("doc_id")), "doc_id", "semi"
        )
        return cls(
            fit_quality_rules(
                materialize(compute_quality_features(labelled)),
                labels,
                sample_rows,
                settings,
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)``, computed as the texts are scanned."""
        return compute_quality_features(documents).select(
            "doc_id", self.rules.score().alias("score")
        )

    def write(self, folder: HadoopPath) -> None:
        weighted = self.rules.weights.items()
        rules = [
            {"weight": weight, "conditions": [cond._asdict() for cond in rule]}
            for rule, weight in weighted
        ]
        write_settings(
            folder, "rules", {"intercept": self.rules.intercept, "rules": rules}
        )

    @classmethod
    def read(cls, folder: HadoopPath) -> Self:
        saved = read_settings(folder, "rules")
        weights = {
            tuple(Condition(**cond) for cond in rule["conditions"]): rule["weight"]
            for rule in saved["rules"]
        }
        return cls(RuleEnsemble(saved["intercept"], weights))


def compute_quality_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the quality features of each full text. Ratios with a zero denominator are 0.

    The ratios are nearly independent of length, so rules trained on typical texts generalise to very long ones.
    """

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    features = {
        "words": col("n_words").cast("double"),
        "word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "repeated_word_share": safe_ratio("n_repeat_words", "n_words"),
        "repeated_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "symbol_share": safe_ratio("n_symbols", "word_chars"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "stops_per_word": safe_ratio("n_stops", "n_words"),
    }
    counts = select_texts(documents).select(
        "doc_id", compute_text_metrics(col("text"), _counts)
    )
    return counts.select(
        "doc_id", *[feature.alias(name) for name, feature in features.items()]
    )


def fit_quality_rules(
    features: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit rules to a deterministic sample of up to ``sample_rows`` labelled rows from ``compute_quality_features``."""
    examples = features.join(labels.select("doc_id", "label"), "doc_id")
    # Downsample first; otherwise every partition would send a full sample's worth of rows to the final sort.
    sample_key = uniform("doc_id")
    fraction = 2 * sample_rows / max(examples.count(), 1)
    sample = (
        examples.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(sample_rows)
        .toArrow()
    )
    columns = {
        name: sample[name].to_numpy() for name in features.drop("doc_id").columns
    }
    return RuleEnsemble.fit(columns, sample["label"].to_numpy(), settings)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Fit rules to the ``(doc_id, label)`` rows of ``labels`` and return ``(doc_id, score)`` for each document.

    The score is the probability of label 1. Texts are scanned once, and scoring is a single column expression.
    Null text is treated as empty. Unless both classes are present, every score is the smoothed rate of label 1.
    Ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    features = materialize(compute_quality_features(documents))
    rules = fit_quality_rules(features, labels, sample_rows, settings)
    return features.select("doc_id", rules.score().alias("score"))


def _counts(text: Column, words: Column) -> dict[str, Column]:
    return base_counts(text, words) | {
        "n_lines": size(non_blank_lines(text)),
        "n_capitals": count_matching_chars(text, r"\p{Lu}+"),
        "n_digits": count_matching_chars(text, r"\p{Nd}+"),
        "n_stops": count_matching_chars(text, r"[.!?]+"),
    }
