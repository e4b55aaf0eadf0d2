"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score is linear in its own features and those of the previous
and next lines, and adjacent lines with the same label add a learned pairwise weight, `coupling`. With two
labels, this scalar replaces a full transition matrix. Forward-backward gives each line's marginal
probability of being good, and a document's score is their mean, weighted by line length.
"""

import operator
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import split_batches, text_bytes
from airledger.llm.training import sample_labelled_docs, minimise, sigmoid

# Byte classes whose relative frequencies in a line are used as features.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+=@\\^_`~",
    b"|/<>[]{}",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        255,
    )
    for byte in range(256)
)
N_FEATURES = len(BYTE_CLASSES) + 7

# Smooth the ratio features as if each line had this many extra plain words, to avoid extremes on short lines.
PLAIN_WORDS = 5

# Training concatenates the sampled lines and splits them into chains of this length.
CHAIN_LINES = 64

# Prior log-odds that a line is good, so that a model trained without labels accepts texts.
PRIOR_LOG_ODDS = 2.0


@dataclass(frozen=True)
class LineModel:
    """A trained CRF, with feature weights for the previous, current and next line."""

    weights: np.ndarray
    coupling: float

    def score(self, column: str = "text") -> Column:
        """Score text quality from 0 to 1. Blank lines are ignored, and an entirely blank text scores 0."""

        @F.arrow_udf("double")
        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_batches(batches):
                yield pa.array(self._scores(texts.to_pylist()))

        return score_quality(text_bytes(column))

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        documents = [_split_lines(text) for text in texts]
        doc_idx = np.repeat(np.arange(len(texts)), [len(lines) for lines in documents])
        lengths = np.array([len(line) for lines in documents for line in lines])
        features = np.concatenate([_extract_features(lines) for lines in documents])
        # Apply weights before gathering neighbours to avoid tripling the matrix, which is large for short lines.
        logits = (
            (features @ w)[idx]
            for w, idx in zip(np.split(self.weights, 3), _context_indexes(doc_idx))
        )
        p_good = compute_marginals(
            PRIOR_LOG_ODDS + sum(logits), doc_idx, self.coupling
        )[0]
        doc_lengths = np.bincount(doc_idx, lengths, len(texts))
        return np.bincount(doc_idx, lengths * p_good, len(texts)) / np.maximum(
            doc_lengths, 1
        )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    lines_per_document: int = 32,
    l2_penalty: float = 0.1,
) -> LineModel:
    """Fit the CRF to `labels` (`doc_id`, `quality`) by maximising L2-regularised conditional likelihood.

    The sample is bounded: up to `max_documents` labelled documents each contribute a random span of up to
    `lines_per_document` lines. Lines inherit their document's label. Chains cross document boundaries,
    because a model that never saw a label transition would let the first line determine all the others.
    """

    @F.arrow_udf("array<float>")
    def sample_line_features(texts: pa.Array) -> pa.Array:
        spans = []
        for text in texts.to_pylist():
            features = _extract_features(_split_lines(text))
            start = zlib.crc32(text) % max(len(features) - lines_per_document + 1, 1)
            spans.append(features[start : start + lines_per_document].ravel())
        return pa.array(spans, pa.list_(pa.float32()))

    sample = sample_labelled_docs(
        docs, labels.select("doc_id", "quality"), max_documents
    )
    table = sample.select(
        F.xxhash64("text").alias("draw"),
        "quality",
        sample_line_features(text_bytes()).alias("features"),
    ).toArrow()
    table = table.sort_by("draw")
    n_lines = pc.list_value_length(table["features"]).to_numpy() // N_FEATURES
    doc_idx = np.repeat(np.arange(len(table)), n_lines)
    line_features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, N_FEATURES)
    )
    features = np.hstack(
        [line_features[idx] for idx in _context_indexes(doc_idx)], dtype=float
    )
    return _fit(features, table["quality"].to_numpy()[doc_idx] == 1, l2_penalty)


def _fit(features: np.ndarray, is_good: np.ndarray, l2_penalty: float) -> LineModel:
    chain = np.arange(len(is_good)) // CHAIN_LINES
    n_same_label = np.sum((is_good[1:] == is_good[:-1]) & (chain[1:] == chain[:-1]))

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        unary_scores = PRIOR_LOG_ODDS + features @ parameters[:-1]
        coupling = parameters[-1]
        p_good, p_same_label, log_partition = compute_marginals(
            unary_scores, chain, coupling
        )
        neg_log_likelihood = (
            log_partition - unary_scores[is_good].sum() - coupling * n_same_label
        )
        gradient = np.append(
            (p_good - is_good) @ features, p_same_label.sum() - n_same_label
        )
        return (
            neg_log_likelihood + l2_penalty / 2 * (parameters @ parameters),
            gradient + l2_penalty * parameters,
        )

    parameters = minimise(compute_loss_and_gradient, features.shape[1] + 1)
    return LineModel(parameters[:-1], float(parameters[-1]))


def compute_marginals(
    unary_scores: np.ndarray, chain: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward over a batch of chains; `chain` holds each line's chain id, ascending from 0.

    Returns the probability that each line is good, the probability that each adjacent pair shares a label,
    and the sum of the chains' log partition functions.
    """
    forward = _forward_pass(unary_scores, chain, coupling)
    backward = _forward_pass(unary_scores[::-1], chain[::-1], coupling)[::-1]
    has_next = np.diff(chain, append=-1) == 0
    left = forward[has_next]
    right = backward[np.roll(has_next, 1)]
    p_same_label = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return (
        sigmoid(forward + backward - unary_scores),
        p_same_label,
        np.logaddexp(coupling * has_next, forward).sum(),
    )


def _forward_pass(
    unary_scores: np.ndarray, chain: np.ndarray, coupling: float
) -> np.ndarray:
    """Return each line's log-odds of being good, given that line and the preceding lines in its chain."""
    log_odds = unary_scores.astype(float)
    has_next = np.diff(chain, append=-1) == 0
    idx = np.flatnonzero(np.diff(chain, prepend=-1))
    while len(idx := idx[has_next[idx]] + 1):
        log_odds[idx] += np.logaddexp(0, log_odds[idx - 1] + coupling) - np.logaddexp(
            coupling, log_odds[idx - 1]
        )
    return log_odds


def _split_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def _extract_features(lines: list[bytes]) -> np.ndarray:
    """Return a feature vector in [0, 1] per line. No feature needs a vocabulary or penalises short lines."""
    features = np.empty((len(lines), N_FEATURES), np.float32)
    seen = set()
    for row, line in zip(features, lines):
        words, class_ids = line.split(), line.translate(_BYTE_CLASS_LOOKUP)
        n_trigrams = max(len(words) - 2, 0)
        n_words, n_bytes = len(words) + PLAIN_WORDS, len(line) + 6 * PLAIN_WORDS
        row[:] = (
            1,
            sum(map(operator.eq, words, words[1:])) / n_words,
            (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
            sum(map(bytes.isupper, words)) / n_words,
            line[:1].islower(),
            line[-1] in b".?!\"'",
            line in seen,
            *(
                class_ids.count(class_id) / n_bytes
                for class_id in range(len(BYTE_CLASSES))
            ),
        )
        seen.add(line)
    # The square root spreads out the small ratios that separate prose from low-quality text.
    return np.sqrt(features)


def _context_indexes(doc_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous, current and next line indexes, clamped to document boundaries."""
    line_idx = np.arange(len(doc_idx))
    return (
        line_idx - (np.diff(doc_idx, prepend=-1) == 0),
        line_idx,
        line_idx + (np.diff(doc_idx, append=-1) == 0),
    )
