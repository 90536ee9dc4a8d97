"""Score document toxicity with a convolutional network and flag documents using per-language thresholds."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    least,
    length,
    lit,
    struct,
)

from tillwatch.llm.corpus import deduplicate_by_id, coalesce_to_empty
from tillwatch.llm.execution import map_texts
from tillwatch.llm.text_cnn import CnnSettings, TextCnn
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.operators.skew import (
    group_totals,
    salted_join,
    with_exclusive_prefix_sum,
)
from tillwatch.runtime import broadcast_if_small, materialize
from tillwatch.sources.filesystem import HadoopPath

SAMPLE_BYTES = 12 << 20
_EXAMPLE_OVERHEAD_BYTES = 256

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 200
MIN_EXAMPLES_PER_LABEL = 10

_LAYERS = ("kernels", "biases", "head", "intercept")


@dataclass(frozen=True)
class ToxicityClassifier(PersistableModel):
    """A trained network and its ``(lang, threshold)`` table, for fitting once and scoring unlabelled corpora.

    Training, input handling and results are the same as for ``score_toxicity``.
    """

    network: TextCnn
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_bytes: int = SAMPLE_BYTES,
        settings: CnnSettings = CnnSettings(),
    ) -> Self:
        """Train the network and calibrate the thresholds, scoring only the labelled documents."""
        texts = _texts(documents).join(
            broadcast_if_small(labels.select("doc_id")), "doc_id", "semi"
        )
        network = fit_network(texts, labels, sample_bytes, settings)
        return cls(network, _fit_thresholds(_score_texts(texts, network), labels))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, threshold, flagged)``. Uncalibrated languages use the default threshold."""
        return _apply_thresholds(
            _score_texts(_texts(documents), self.network), self.thresholds
        )

    def write(self, directory: HadoopPath) -> None:
        network = self.network
        layers = {name: getattr(network, name).tolist() for name in _LAYERS}
        write_settings(
            directory,
            "network",
            {
                "settings": asdict(network.settings),
                "longest": network.longest,
                **layers,
            },
        )
        slots = np.flatnonzero(network.owners)
        vectors = pa.array(list(network.embeddings[slots]), pa.list_(pa.float32()))
        embeddings = pa.table(
            {
                "slot": slots,
                "owner": network.owners[slots].view(np.int64),
                "vector": vectors,
            }
        )
        directory.spark.createDataFrame(embeddings).write.parquet(
            (directory / "embeddings").uri
        )
        self.thresholds.write.parquet((directory / "thresholds").uri)

    @classmethod
    def read(cls, directory: HadoopPath) -> Self:
        saved = read_settings(directory, "network")
        network = TextCnn(
            CnnSettings(
                **saved["settings"] | {"widths": tuple(saved["settings"]["widths"])}
            )
        )
        network.longest = saved["longest"]
        for name in _LAYERS:
            getattr(network, name)[:] = saved[name]
        embeddings = directory.spark.read.parquet(
            (directory / "embeddings").uri
        ).toArrow()
        slots = embeddings["slot"].to_numpy()
        vectors = embeddings["vector"].combine_chunks().flatten().to_numpy()
        network.owners[slots] = embeddings["owner"].to_numpy().view(np.uint64)
        network.embeddings[slots] = vectors.reshape(-1, network.settings.dimensions)
        return cls(
            network, directory.spark.read.parquet((directory / "thresholds").uri)
        )


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    settings: CnnSettings = CnnSettings(),
) -> DataFrame:
    """Return each document's ``score`` (0 to 1), its language's ``threshold``, and whether it is ``flagged``.

    The network is trained on the ``(doc_id, label)`` rows of ``labels``, using at most ``sample_bytes`` of
    untruncated texts and no other features. Every document is scored in full, and thresholds are fitted on all labels.

    Null text is scored as empty, and documents without a language share a threshold. If either class is missing,
    every score is the smoothed positive rate. Document ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input produces empty output.
    """
    texts = _texts(documents)
    scored = _score_texts(texts, fit_network(texts, labels, sample_bytes, settings))
    return _apply_thresholds(scored, _fit_thresholds(scored, labels))


def fit_network(
    texts: DataFrame, labels: DataFrame, sample_bytes: int, settings: CnnSettings
) -> TextCnn:
    """Train on a deterministic sample with half of ``sample_bytes`` per class, since toxic texts are rare.

    Texts that would use more than a quarter of their class's byte budget are excluded.
    """
    sizes = texts.select(
        "doc_id", (length("text") + _EXAMPLE_OVERHEAD_BYTES).alias("size")
    )
    examples = materialize(sizes.join(labels.select("doc_id", "label"), "doc_id"))
    n_total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    eligible = examples.filter(col("size") <= sample_bytes // 8)
    cumulative = with_exclusive_prefix_sum(eligible, col("size"), ["doc_id"], ["label"])
    selected = cumulative.filter(
        col("ahead") + col("size") <= sample_bytes // 2
    ).select("doc_id", "label")
    sample = (
        texts.join(broadcast(selected), "doc_id")
        .select("doc_id", "text", "label")
        .toArrow()
        .sort_by("doc_id")
    )
    return TextCnn.fit(
        sample["text"].to_pylist(),
        sample["label"].to_pylist(),
        (n_toxic + 1) / (n_total + 3),
        settings,
    )


def fit_language_thresholds(examples: DataFrame) -> DataFrame:
    """Return the ``(lang, threshold)`` rows that maximize F1 on ``(lang, score, label)`` examples.

    Ties go to the threshold closest to the default. Only counts per score bucket are shuffled. Languages with too
    few examples of either class are omitted.
    """
    bucket = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    counts = examples.groupBy("lang", bucket.alias("step")).agg(
        count("*").alias("rows"), F.sum("label").alias("toxic")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    n_toxic = F.sum("toxic").over(lang_window)
    n_total = F.sum("rows").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("rows").over(desc_window) + n_toxic)
    )
    # Any threshold from just above the next lower non-empty bucket up to this one flags the same examples.
    lower = (lead("step", default=-1).over(desc_window) + 1) / THRESHOLD_STEPS
    upper = col("step") / THRESHOLD_STEPS
    threshold = least(greatest(lit(DEFAULT_THRESHOLD), lower), upper)
    candidate = struct(
        f1, -F.abs(threshold - DEFAULT_THRESHOLD), threshold.alias("threshold")
    )
    candidates = counts.select(
        "lang",
        candidate.alias("choice"),
        least(n_toxic, n_total - n_toxic).alias("rarer"),
    )
    eligible = candidates.filter(col("rarer") >= MIN_EXAMPLES_PER_LABEL)
    return eligible.groupBy("lang").agg(F.max("choice")["threshold"].alias("threshold"))


def _texts(documents: DataFrame) -> DataFrame:
    columns = (
        col("doc_id").cast("bigint"),
        coalesce_to_empty("text").alias("text"),
        coalesce_to_empty("lang").alias("lang"),
    )
    return deduplicate_by_id(documents.select(*columns)).withColumn(
        "text", F.lower("text").cast("binary")
    )


def _score_texts(texts: DataFrame, network: TextCnn) -> DataFrame:
    def score_batch(
        doc_ids: list[int], texts: list[bytes], languages: list[str]
    ) -> tuple:
        return doc_ids, network.scores(texts), languages

    return materialize(
        map_texts(texts, score_batch, "doc_id bigint, score double, lang string")
    )


def _fit_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        fit_language_thresholds(scored.join(labels.select("doc_id", "label"), "doc_id"))
    )


def _apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = salted_join(
        scored,
        thresholds,
        "lang",
        ["doc_id"],
        "left",
        sizes=group_totals(scored, "lang"),
    )
    joined = joined.fillna({"threshold": DEFAULT_THRESHOLD})
    return joined.selectExpr(
        "doc_id", "score", "threshold", "score >= threshold AS flagged"
    )
