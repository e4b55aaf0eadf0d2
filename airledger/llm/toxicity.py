"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted in order, and each model takes the probabilities of the earlier categories along
with the text features. Training uses out-of-fold probabilities, from models that never saw the row, so
later models do not overestimate how reliable the earlier ones are on unseen text.

A word's *stems* are its first eight bytes and its prefixes of four to seven bytes, which match inflected
forms. A longer word may be a compound, or a clause in a script without spaces, so stems are also extracted
at its later characters. Each stem is packed into one integer without hashing. A selected stem yields two
features: presence, which is not diluted by text length, and density, which separates abusive from benign use.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airledger.llm.corpus import split_batches, text_or_empty
from airledger.llm.training import sample_labelled_docs, minimise, sigmoid
from airledger.scratch import materialize_with_metrics

# English seed words that identify the category of a text already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

PREFIX_BYTES = range(4, 8)

# A stem is selected as a feature if it is this many times as frequent in the texts of some category as in
# the rest, and its G statistic is significant at p = 1e-6.
MIN_LIFT = 3
MIN_ASSOCIATION = 24.0

# A stem is *high-density* in a text if it repeats and makes up at least this fraction of the words. Few
# stems qualify, so p = 1e-3 is strict enough for them. This detects abuse in languages with few labels.
HIGH_DENSITY_THRESHOLD = 0.005
MIN_HIGH_DENSITY_ASSOCIATION = 10.8

# The fraction of a text's words at which the density feature saturates. Word counts are smoothed by
# adding PLAIN_WORDS, so that a single occurrence does not dominate a very short text.
SATURATION_DENSITY = 0.04
PLAIN_WORDS = 100

_LETTERS_ONLY = bytes(
    byte * (byte > 127 or chr(byte) in string.ascii_lowercase) for byte in range(256)
)
_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int
    n_columns: int

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)

    def with_column(self, values: np.ndarray) -> "Features":
        """Return a copy of the matrix with `values` appended as a column."""
        new_entries = (
            np.arange(self.n_rows),
            np.full(self.n_rows, self.n_columns),
            values,
        )
        return Features(
            *map(np.append, self, new_entries), self.n_rows, self.n_columns + 1
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Trained models. Each has two weights per sorted stem, a bias, and a weight per earlier category."""

    stems: np.ndarray
    models: dict[str, np.ndarray]

    def probabilities(self, column: str = "text") -> Column:
        """Return a struct of probabilities by category. Texts with no known stems get the base rates."""

        @F.arrow_udf(
            StructType([StructField(name, DoubleType()) for name in self.models])
        )
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_batches(batches):
                yield pa.StructArray.from_arrays(
                    self._predict(texts), names=list(self.models)
                )

        return toxicity(F.make_valid_utf8(text_or_empty(column)))

    def _predict(self, texts: pa.Array) -> list[np.ndarray]:
        inputs = _extract_features(texts, self.stems).with_column(np.ones(len(texts)))
        probs = []
        for model in self.models.values():
            probs.append(sigmoid(inputs.log_odds(model)))
            inputs = inputs.with_column(probs[-1])
        return probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] | None = None,
    max_documents: int = 20_000,
    n_folds: int = 5,
    penalty: float = 0.02,
) -> ToxicityChain:
    """Fit one model per category, in order. `categories` names binary (0/1) columns of `labels`.

    If the annotations only say whether a text is toxic, `seeds` prepends finer categories to the chain:
    a text belongs to one if it is positive for the last of `categories` and contains one of its seed words.

    Feature selection runs in Spark on a sample of up to `max_documents` labelled documents. The sample
    bounds the size of the sparse matrix on which the logistic models are then fitted with an L2 `penalty`.
    """
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", *categories), max_documents
    )
    text = F.make_valid_utf8("text")
    label_exprs = {
        name: (F.col(categories[-1]) == 1)
        & text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b")
        for name, words in (seeds or {}).items()
    } | {name: F.col(name) == 1 for name in categories}
    sample, metrics = materialize_with_metrics(
        sample.select(
            text.alias("text"), F.array(*label_exprs.values()).alias("marks")
        ),
        n_texts=F.count("*"),
        n_marked=F.array(
            *(F.count_if(F.col("marks")[index]) for index in range(len(label_exprs)))
        ),
    )
    stems = _select_predictive_stems(
        sample, metrics["n_texts"], list(metrics["n_marked"])
    )
    design, targets = _build_design_matrix(sample, stems, len(label_exprs))
    models = fit_chain(design, targets, n_folds, penalty)
    return ToxicityChain(stems, dict(zip(label_exprs, models)))


def fit_chain(
    design: Features, targets: np.ndarray, n_folds: int, penalty: float
) -> list[np.ndarray]:
    """Fit one model per column of `targets`, with weights for `design`, a bias and the earlier targets."""
    fold_ids = np.arange(design.n_rows) % n_folds
    ones = np.ones(design.n_rows)
    inputs, models = design.with_column(ones), []
    for target in targets.T:
        models.append(_fit_logistic(inputs, target, ones, penalty))
        if len(models) < targets.shape[1]:
            oof_probs = np.empty(len(target))
            for fold in range(n_folds):
                model = _fit_logistic(inputs, target, fold_ids != fold, penalty)
                oof_probs[fold_ids == fold] = sigmoid(inputs.log_odds(model))[
                    fold_ids == fold
                ]
            inputs = inputs.with_column(oof_probs)
    return models


def _fit_logistic(
    inputs: Features, target: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = inputs.log_odds(weights)
        log_loss = train_mask @ (np.logaddexp(0, log_odds) - target * log_odds)
        residuals = train_mask * (sigmoid(log_odds) - target)
        gradient = np.bincount(
            inputs.column, inputs.value * residuals[inputs.row], inputs.n_columns
        )
        return (
            log_loss + penalty / 2 * (weights @ weights),
            gradient + penalty * weights,
        )

    return minimise(objective, inputs.n_columns)


def _select_predictive_stems(
    sample: DataFrame, n_texts: int, n_positive: list[int]
) -> np.ndarray:
    """Return the sorted stems whose presence or high density is strongly associated with some category."""
    count_cols = [f"n_{index}" for index in range(len(n_positive))]

    def build_count_batch(
        stems: pa.Array, code: np.ndarray, labels: np.ndarray, threshold: float
    ) -> pa.RecordBatch:
        counts = [
            np.bincount(subset, minlength=len(stems))
            for subset in (code, *(code[mask] for mask in labels.T))
        ]
        batch = pa.record_batch(
            [stems, np.full(len(stems), threshold), *counts],
            ["stem", "bar", "n", *count_cols],
        )
        return batch.filter(counts[0] > 0)

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = (
                batch["marks"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            for texts in split_batches([batch["text"]]):
                row, stem, n_words = _extract_stems(texts)
                encoded = pa.array(stem).dictionary_encode()
                row, code, term_freq = _count_pairs(row, encoded.indices.to_numpy())
                is_dense = (term_freq > 1) & (
                    term_freq >= HIGH_DENSITY_THRESHOLD * n_words[row]
                )
                yield build_count_batch(
                    encoded.dictionary, code, labels[row], MIN_ASSOCIATION
                )
                yield build_count_batch(
                    encoded.dictionary,
                    code[is_dense],
                    labels[row[is_dense]],
                    MIN_HIGH_DENSITY_ASSOCIATION,
                )
                labels = labels[len(texts) :]

    schema = ", ".join(
        ["stem long, bar double, n long", *(f"{name} long" for name in count_cols)]
    )
    sums = (F.sum(name).alias(name) for name in ["n", *count_cols])
    counts = sample.mapInArrow(count_stems, schema).groupBy("stem", "bar").agg(*sums)
    g_stats = (
        _g_statistic(F.col(name), F.col("n"), n, n_texts)
        for name, n in zip(count_cols, n_positive)
    )
    selected = (
        counts.filter(F.array_max(F.array(*g_stats)) >= F.col("bar"))
        .select("stem")
        .distinct()
    )
    return np.sort(selected.toArrow()["stem"].to_numpy())


def _g_statistic(
    n_both: Column, n_with_stem: Column, n_positive: int, n_texts: int
) -> Column:
    """Return the G statistic for a stem and a category, or 0 if the lift does not exceed `MIN_LIFT`."""

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    cells = (
        n_both,
        n_with_stem - n_both,
        n_positive - n_both,
        n_texts - n_positive - n_with_stem + n_both,
    )
    margins = n_with_stem, n_texts - n_with_stem, n_positive, n_texts - n_positive
    statistic = 2 * (sum_xlogx(*cells, n_texts) - sum_xlogx(*margins))
    exceeds_min_lift = (
        n_both * (n_texts - n_positive) > MIN_LIFT * (n_with_stem - n_both) * n_positive
    )
    return F.when(exceeds_min_lift, statistic).otherwise(0.0)


def _build_design_matrix(
    sample: DataFrame, stems: np.ndarray, n_categories: int
) -> tuple[Features, np.ndarray]:
    """Collect the sample's features and labels, sorted by text hash for a deterministic row order."""

    @F.arrow_udf("array<struct<column: long, value: double>>")
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            features = _extract_features(texts, stems)
            pairs = pa.StructArray.from_arrays(
                [features.column, features.value], names=["column", "value"]
            )
            yield pa.ListArray.from_arrays(
                features.row.searchsorted(np.arange(len(texts) + 1)), pairs
            )

    table = sample.select(
        F.xxhash64("text").alias("draw"), "marks", vectorize("text").alias("entries")
    )
    table = table.toArrow().sort_by("draw")
    row = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["entries"]).to_numpy()
    )
    column, value = (
        field.to_numpy() for field in pc.list_flatten(table["entries"]).flatten()
    )
    labels = pc.list_flatten(table["marks"]).to_numpy().reshape(-1, n_categories)
    return Features(row, column, value, len(table), 2 * len(stems)), labels


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> Features:
    """Compute presence and square-root density features for each `vocabulary` stem, ordered by row."""
    row, stem, n_words = _extract_stems(texts)
    index = pc.index_in(stem, pa.array(vocabulary)).fill_null(-1).to_numpy()
    row, index, term_freq = _count_pairs(row[index >= 0], index[index >= 0])
    density = np.minimum(
        term_freq / (n_words[row] + PLAIN_WORDS) / SATURATION_DENSITY, 1
    )
    columns = 2 * index[:, None] + [0, 1]
    values = np.column_stack([np.ones(len(row)), np.sqrt(density)])
    return Features(
        row.repeat(2), columns.ravel(), values.ravel(), len(texts), 2 * len(vocabulary)
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, with their counts."""
    pairs, counts = np.unique(first << 32 | second, return_counts=True)
    return *np.divmod(pairs, 1 << 32), counts


def _extract_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the lowercased texts and return each stem's text index, the stems and per-text word counts."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7f]", " ")
    ).cast(pa.binary())
    letters = b" ".join([b"", *normalized.to_pylist(), bytes(8)]).translate(
        _LETTERS_ONLY
    )
    boundaries = np.flatnonzero(np.diff(np.frombuffer(letters, np.uint8) > 0)) + 1
    start = boundaries[::2]
    length = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum(pc.binary_length(normalized).to_numpy() + 1)
    n_words = np.diff(start.searchsorted(text_ends), prepend=0)
    row = np.repeat(np.arange(len(texts)), n_words)
    word_idx, offset = _inner_stem_offsets(
        np.frombuffer(letters, np.uint8), start, length
    )
    suffixes = row[word_idx], start[word_idx] + offset, length[word_idx] - offset
    row, start, length = map(np.append, (row, start, length), suffixes)
    packed = np.ndarray(len(letters) - 7, "<i8", letters, strides=1)[start]
    rows = [row]
    stems = [packed & _PREFIX_MASKS[np.minimum(length, 8)]]
    for n_bytes in PREFIX_BYTES:
        rows.append(row[length >= n_bytes])
        stems.append(
            packed[length >= n_bytes] & _PREFIX_MASKS[n_bytes] | ord("*") << 8 * n_bytes
        )
    return np.concatenate(rows), np.concatenate(stems), n_words


def _inner_stem_offsets(
    letters: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index and byte offset of each stem that starts inside a word over eight bytes long."""
    n_offsets = np.where(length > 8, length - PREFIX_BYTES[0], 0)
    word_idx = np.repeat(np.arange(len(start)), n_offsets)
    offset = (
        np.arange(1, len(word_idx) + 1) - (np.cumsum(n_offsets) - n_offsets)[word_idx]
    )
    is_char_boundary = letters[start[word_idx] + offset] & 0xC0 != 0x80
    return word_idx[is_char_boundary], offset[is_char_boundary]
