"""Language identification with a byte-level bidirectional GRU.

The model is trained on a bounded sample of labelled documents. At inference, each full text is split into
consecutive windows that a task processes in batches, giving per-language probabilities for every byte. These are
mean-pooled per document, so a quotation in another language lowers the score but does not change the label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm import gru
from onomast.llm.tasks import map_columns, lengths_to_offsets, slice_texts, utf8_values
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_PASS = 1024
_PROBABILITIES_TYPE = pa.list_(pa.float64())


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample has up to `sample_documents` excerpts of `excerpt_bytes`, balanced by language."""

    sample_documents: int = 4096
    excerpt_bytes: int = 2048
    window: int = 64
    units: int = 8
    steps: int = 250
    batch_windows: int = 96
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained GRU of roughly ten thousand parameters, with the language for each label index."""

    languages: tuple[str, ...]
    weights: gru.Weights
    window: int

    def label_bytes(self, text: str) -> list[str]:
        """Return the most probable language for each UTF-8 byte, for locating language switches within a text."""
        data = text.encode()
        predictions = self._passes(_split_into_windows([data], self.window)[0])
        labels = [
            label
            for _, probs in predictions
            for label in probs.argmax(axis=0).T.ravel()
        ]
        return [self.languages[label] for label in labels[: len(data)]]

    def pooled(self, texts: pa.Array) -> pa.Array:
        """Return each text's language probabilities, mean-pooled over its bytes. Empty texts get zeros."""
        means = np.zeros((len(texts), len(self.languages)))
        for chunk in slice_texts(texts):
            windows, text_indices, lengths = _split_into_windows(
                list(utf8_values(texts[chunk])), self.window
            )
            for rows, probs in self._passes(windows):
                probs *= (windows[rows] != gru.PADDING_SYMBOL).T
                np.add.at(means[chunk], text_indices[rows], probs.sum(axis=1).T)
            means[chunk] /= np.maximum(lengths, 1)[:, None]
        return pa.FixedSizeListArray.from_arrays(
            means.round(5).ravel(), len(self.languages)
        ).cast(_PROBABILITIES_TYPE)

    def _passes(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            rows = slice(start, start + _WINDOWS_PER_PASS)
            yield rows, gru.predict_probabilities(
                self.weights, np.ascontiguousarray(windows[rows].T, dtype=np.intp)
            )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Sampling is based on a hash of id and text, so the model does not depend on row order. If no rows qualify,
    the model has no languages.
    """
    sample = _sample_excerpts(labelled_df, config)
    languages = tuple(sorted({language for language, _ in sample}))
    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(len(languages), config.units, rng)
    if len(languages) > 1:
        excerpts = [
            [excerpt for label, excerpt in sample if label == language]
            for language in languages
        ]
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        gru.train(weights, _generate_batches(excerpts, config, rng), learning_rates)
    return LanguageModel(languages, weights, config.window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the predicted language's pooled probability) for each row.

    Predictions depend only on the full text, so duplicate rows get the same result and ids may be null. Ties go to
    the language that sorts first. Texts that are null or have no letters get `und` with score 0, as do all texts if
    the model has no languages. Empty input gives an empty result.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    pooled_df = docs.select(
        "doc_id",
        F.when(
            F.col("text").rlike(_LETTER_PATTERN),
            map_columns(model.pooled, _PROBABILITIES_TYPE, "text"),
        ).alias("means"),
    )
    max_prob = F.array_max("means")
    language = F.get(
        F.lit(list(model.languages)),
        F.array_position("means", max_prob).cast("int") - 1,
    )
    return pooled_df.select(
        "doc_id",
        F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(max_prob, F.lit(0.0)).alias("score"),
    )


def _sample_excerpts(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, bytes]]:
    """Collect a hash-based sample stratified by language, with one excerpt per row at a pseudorandom offset."""
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        F.col("lang").cast("string"),
        F.col("text").cast("binary"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(config.seed)), 1).alias(
            "draw"
        ),
    )
    counts_df = materialize(valid_df.groupBy("lang").count())
    start = F.col("draw") % F.greatest(
        F.length("text") - config.excerpt_bytes + 1, F.lit(1)
    )
    excerpts_df = valid_df.withColumn(
        "text", F.substr("text", (start + 1).cast("int"), F.lit(config.excerpt_bytes))
    )
    ranked_df = skew_safe_lookup(
        excerpts_df, counts_df, "lang", spread_by="draw"
    ).withColumn("place", F.col("draw") / 2.0**63 * F.col("count"))
    candidates_df = ranked_df.where(
        F.col("place") <= config.sample_documents / max(counts_df.count(), 1)
    )
    sample_df = candidates_df.orderBy("place", "lang", "text").limit(
        config.sample_documents
    )
    return [(row.lang, bytes(row.text)) for row in sample_df.collect()]


def _generate_batches(
    excerpts: Sequence[Sequence[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling languages uniformly."""
    while True:
        labels = rng.integers(len(excerpts), size=config.batch_windows)
        texts = []
        for label, excerpt_fraction, offset_fraction in zip(
            labels, *rng.random((2, len(labels)))
        ):
            excerpt = excerpts[label][int(excerpt_fraction * len(excerpts[label]))]
            start = int(offset_fraction * len(excerpt))
            texts.append(excerpt[start : start + config.window])
        yield _split_into_windows(texts, config.window)[0].T.astype(np.intp), labels


def _split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into windows of `width` bytes, padding the last window of each text.

    Return the windows, the text index of each window, and the text lengths.
    """
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    window_counts = -(-lengths // width)
    symbols = np.full(window_counts.sum() * width, gru.PADDING_SYMBOL, dtype=np.uint16)
    for text, start in zip(texts, lengths_to_offsets(window_counts) * width):
        symbols[start : start + len(text)] = np.frombuffer(text, dtype=np.uint8)
    return (
        symbols.reshape(-1, width),
        np.arange(len(texts)).repeat(window_counts),
        lengths,
    )
