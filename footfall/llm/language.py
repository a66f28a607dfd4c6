"""Language identification with unigram models over a fixed subword vocabulary.

Each language has its own probability for every piece, fitted by expectation maximisation (EM). A
text's likelihood is summed over all its segmentations, so each language can favour a different one.
Pieces never span whitespace, so the likelihood factorises over words and the forward algorithm only
needs to run on the distinct words in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.columns import batched_arrow_udf, quoted, struct_array, expand_struct
from footfall.llm.lattice import Lattice, load_vocabulary
from footfall.llm.vocabularies import MULTILINGUAL_BPE_FILE, resolve_vocabulary_path
from footfall.llm.words import WordBatch, split_words

UNDETERMINED = "und"

# The model is shipped to every task. At this limit, with 50,000 pieces, it is about 50 MB.
MAX_LANGUAGES = 256

_MODEL_SCHEMA = "lang string, piece_logs binary"
_PSEUDO_COUNTS = 100.0
_BATCH_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**16

# The forward algorithm takes one step per byte of a word. Longer runs without whitespace are split
# into chunks of this many bytes, which forces a piece boundary but lets the chunks be vectorised.
_MAX_RUN_LENGTH = 256


@dataclass(frozen=True)
class LanguageModel:
    """Per-language natural log-probabilities of the pieces in the ``vocabulary`` file."""

    vocabulary: str
    piece_logs: dict[str, np.ndarray]

    @classmethod
    def from_table(
        cls, model_df: DataFrame, vocabulary_path: str | None = None
    ) -> "LanguageModel":
        """Load a model serialised by :meth:`to_table`."""
        log_probs = {
            lang: np.frombuffer(data, "<f4")
            for lang, data in sorted(model_df.collect())
        }
        return cls(
            resolve_vocabulary_path(vocabulary_path, MULTILINGUAL_BPE_FILE), log_probs
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per language."""
        rows = [
            (lang, log_probs.tobytes()) for lang, log_probs in self.piece_logs.items()
        ]
        return spark.createDataFrame(rows, _MODEL_SCHEMA)

    def log_likelihoods(self, words: WordBatch) -> np.ndarray:
        """Return each text's log-likelihood, with one row per language plus a background row.

        The background row comes last and models unknown languages as uniform over all pieces.
        """
        models = [*self.piece_logs.values(), _uniform_log_probs(self.vocabulary)]
        word_log_probs = np.zeros((len(models), len(words.distinct)))
        for word_indices, lattice in _iter_lattices(self.vocabulary, words):
            for row, model in zip(word_log_probs, models):
                np.add.at(row, word_indices, lattice.log_probabilities(model))
        text_indices = arrays.parent_indices(words.offsets)
        num_texts = len(words.offsets) - 1
        return np.array(
            [
                np.bincount(text_indices, row.take(words.ids), num_texts)
                for row in word_log_probs
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each non-null text and its posterior probability."""
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.piece_logs:
            log_probs = self.log_likelihoods(split_words(texts))
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            odds = np.exp(log_probs - log_probs.max(axis=0))
            best_indices = np.where(is_valid, log_probs[:-1].argmax(axis=0), -1)
            scores = is_valid * odds[:-1].max(axis=0) / odds.sum(axis=0)
        labels = pa.array([UNDETERMINED, *self.piece_logs])
        return struct_array(lang_pred=labels.take(best_indices + 1), score=scores)


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    sample_size: int = 1000,
    num_iterations: int = 5,
) -> LanguageModel:
    """Fit a model on documents that have a ``lang`` label and contain at least one letter.

    Each language is fitted in its own task, on a random sample of at most ``sample_size`` distinct,
    untruncated texts. The model is empty if no documents qualify.
    """
    path = resolve_vocabulary_path(vocabulary_path, MULTILINGUAL_BPE_FILE)

    def fit_language(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"][:sample_size].combine_chunks()
        log_probs = fit_piece_log_probs(
            path, split_words(texts), num_iterations
        ).astype("<f4")
        return pa.table(
            {"lang": sample["lang"][:1], "piece_logs": [log_probs.tobytes()]}
        )

    sample = _sample_per_language(
        docs.filter(F.col("lang").isNotNull() & _has_letter()), sample_size
    )
    return LanguageModel.from_table(
        sample.groupBy("lang").applyInArrow(fit_language, _MODEL_SCHEMA), path
    )


def fit_piece_log_probs(
    vocabulary_path: str, words: WordBatch, num_iterations: int
) -> np.ndarray:
    """Estimate piece log-probabilities with ``num_iterations`` rounds of EM."""
    word_counts = np.bincount(words.ids)
    log_probs = _uniform_log_probs(vocabulary_path)
    for _ in range(num_iterations):
        counts = np.full(len(log_probs), _PSEUDO_COUNTS / len(log_probs))
        for word_indices, lattice in _iter_lattices(vocabulary_path, words):
            counts += lattice.expected_counts(log_probs, word_counts[word_indices])
        log_probs = np.log(counts / counts.sum())
    return log_probs


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the text alone.

    The prior over languages is uniform, and ties are broken alphabetically. A text in an unseen
    script gets the closest language with a score near 0. Null texts and texts without letters get
    ``und`` with a score of 0, as does every text when the model is empty.
    """
    predict_udf = batched_arrow_udf(
        model.predict, "lang_pred string, score double", _BATCH_BYTES
    )
    return expand_struct(docs, predict_udf(F.when(_has_letter(), F.col("text"))))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all languages in the model. An empty
    model cannot score texts, so it only drops those without letters.
    """
    if not model.piece_logs:
        return docs.filter(_has_letter())
    packed_df = docs.select("text", F.struct(*map(quoted, docs.columns)).alias("row"))
    is_allowed = F.col("lang_pred").isin(
        list(model.piece_logs) if languages is None else languages
    )
    is_confident = F.col("score") >= min_score
    return (
        identify_languages(packed_df, model)
        .filter(is_allowed & is_confident)
        .select("row.*")
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about 1.5 times ``sample_size`` distinct texts per language, before shuffling them."""
    hashed_df = labelled_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"one model holds at most {MAX_LANGUAGES} languages")
    if not counts:
        return hashed_df
    fractions = F.create_map(
        *(F.lit(x) for lang, n in counts for x in (lang, 1.5 * sample_size / max(n, 1)))
    )
    is_sampled = F.shiftrightunsigned("draw", 11) / 2**53 < fractions[F.col("lang")]
    return hashed_df.filter(is_sampled).distinct().repartition(4 * len(counts), "lang")


def _uniform_log_probs(vocabulary_path: str) -> np.ndarray:
    vocab_size = len(load_vocabulary(vocabulary_path).pieces)
    return np.full(vocab_size, -np.log(vocab_size))


def _iter_lattices(
    vocabulary_path: str, words: WordBatch
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Split distinct words into chunks and yield their word indices and lattices in batches."""
    data, offsets = arrays.unpack_binary(words.distinct)
    data = np.insert(data, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    chunk_offsets = arrays.split_long_lists(offsets, _MAX_RUN_LENGTH)
    word_indices = arrays.parent_indices(np.searchsorted(chunk_offsets, offsets))
    for batch_slice in arrays.stretches(chunk_offsets, _LATTICE_BYTES):
        bounds = chunk_offsets[batch_slice.start : batch_slice.stop + 1]
        batch_data = data[bounds[0] : bounds[-1]]
        yield word_indices[batch_slice], Lattice(
            load_vocabulary(vocabulary_path), batch_data, bounds - bounds[0]
        )
