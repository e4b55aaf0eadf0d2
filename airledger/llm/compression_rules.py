"""Text quality filters based on basic counts and Zstandard compression ratio bands.

Repetitive text compresses far better than prose, and encoded or random data far worse. Short texts
compress less than long ones, so the bounds depend on length. Fixed-size chunks are checked as well as the
full text, because a text that is half padding and half noise has the same overall ratio as prose.

Noise from a small alphabet, such as hexadecimal digits, compresses as well as prose does, so no band can
exclude it. It is detected by its uniform character distribution, which natural language does not have.

The default bands are wide enough for any prose. `fit_bands` narrows them to fit a specific corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airledger.llm.corpus import split_batches, text_bytes, text_or_empty
from airledger.scratch import checkpoint_lookup_table, materialize

SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = b" \t\n\v\f\r"

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = _WHITE_SPACE + bytes(range(0x80, 0xC0))

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Histogram resolution for band fitting: bins per doubling of length, and bins across the ratio band.
LENGTH_BINS = 32
RATIO_BINS = 500

# Number of non-empty histogram bins at which the fitted and default bands are weighted equally.
DEFAULT_WEIGHT = 10

# Entries are (text length in bytes, min ratio, max ratio), where ratio is compressed / uncompressed size.
# Bounds are interpolated on log length and clamped outside the listed range.
Bands = tuple[tuple[int, float, float], ...]

_METRICS_TYPE = pa.struct(
    {name: pa.int64() for name in (*COUNT_COLUMNS, "n_bytes", "packed_bytes")}
    | {"packed_chunks": pa.list_(pa.int32()), "unevenness": pa.float64()}
)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds that a text must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = (
        (64, 0.50, 1.30),
        (256, 0.38, 0.87),
        (512, 0.33, 0.77),
        (1_024, 0.29, 0.68),
        (2_048, 0.26, 0.62),
        (4_096, 0.23, 0.58),
        (65_536, 0.16, 0.52),
    )
    # Overrides for `bands`, keyed by bytes per character (1-4), since writing systems compress differently.
    bands_by_width: Mapping[int, Bands] = field(default_factory=dict)
    level: int = 3
    chunk_bytes: int = 2_048
    # Maximum fraction of a text's chunks allowed outside the band.
    max_odd_chunk_share: float = 0.3
    # Minimum normalized index of coincidence: about 1 for uniformly random characters, 1.7 for English letters.
    min_unevenness: float = 1.2

    def limits(
        self, n_bytes: Column, char_width: Column | None = None
    ) -> tuple[Column, Column]:
        """Return the min and max accepted compression ratio for the given length and bytes per character."""
        min_ratio, max_ratio = _interpolate_bands(self.bands, n_bytes)
        if char_width is not None:
            for band_width, bands in self.bands_by_width.items():
                low, high = (
                    F.when(char_width == band_width, bound)
                    for bound in _interpolate_bands(bands, n_bytes)
                )
                min_ratio = low.otherwise(min_ratio)
                max_ratio = high.otherwise(max_ratio)
        return min_ratio, max_ratio

    def compressor(self) -> zstandard.ZstdCompressor:
        """Create the compressor used to measure compression ratios."""
        return zstandard.ZstdCompressor(level=self.level, write_content_size=False)


def fit_bands(
    docs: DataFrame, rules: Rules = Rules(), iqr_multiplier: float = 3.0
) -> Rules:
    """Return `rules` with lower bounds raised towards Q1 - `iqr_multiplier` * IQR of the ratios in `docs`.

    Bounds are fitted per power-of-two length bucket and character width, using all texts within the given
    bands. Sparse buckets keep wider bounds, and empty buckets are unchanged. Length bins are weighted
    equally, so heavily duplicated texts, which occupy few bins, cannot dominate the fit.
    Upper bounds are unchanged, because noise is equally incompressible in every corpus.
    """

    @F.arrow_udf("long")
    def compressed_size_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = rules.compressor()
        for texts in split_batches(batches):
            yield pa.array(
                [len(compressor.compress(text)) for text in texts.to_pylist()],
                pa.int64(),
            )

    sizes = docs.select(
        _width(), F.length(text_bytes()), compressed_size_udf(text_bytes())
    )
    min_ratio, max_ratio = rules.limits(F.col("n_bytes"))
    normalized_ratio = (F.try_divide("packed_bytes", "n_bytes") - min_ratio) / (
        max_ratio - min_ratio
    )
    bins = sizes.toDF("width", "n_bytes", "packed_bytes").groupBy(
        "width",
        F.round(LENGTH_BINS * F.log2("n_bytes")).alias("length"),
        (F.round(RATIO_BINS * normalized_ratio) / RATIO_BINS).alias("place"),
    )
    histogram = materialize(bins.count()).where("place between 0 and 1")
    totals = checkpoint_lookup_table(
        histogram.groupBy("width", "length").agg(F.sum("count").alias("total"))
    )
    weighted = histogram.join(totals, ["width", "length"]).selectExpr(
        "*", "bigint(1e9 * count / total) say"
    )
    quartiles = weighted.groupBy(
        "width", F.round(F.col("length") / LENGTH_BINS).cast("int")
    ).agg(F.percentile("place", [0.25, 0.75], F.col("say")), F.count("*"))
    cutoffs = defaultdict(dict)
    for width, log2_length, (q1, q3), n_bins in quartiles.collect():
        fit_weight = n_bins / (n_bins + DEFAULT_WEIGHT)
        cutoffs[width][1 << log2_length] = fit_weight * max(
            q1 - iqr_multiplier * (q3 - q1), 0
        )
    return replace(
        rules,
        bands_by_width={
            width: _narrow_bands(rules.bands, cutoffs[width]) for width in cutoffs
        },
    )


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add text counts, compression metrics and the filter result to each document.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words and `SYMBOLS` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated word trigram.
    - `base_failed`: whether the text has too few words or too many repeated words. Empty text fails.
    - `ratio`: compressed / uncompressed size, or null for empty text.
    - `odd_chunk_share`: fraction of chunks outside the band, or 0 if the text fits in one chunk.
    - `reason`: the first failed rule, if any. `kept` is true if all rules pass.
    """

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = rules.compressor()
        chunk_bytes = rules.chunk_bytes
        for texts in split_batches(batches):
            rows = [
                (
                    *_compute_counts(text),
                    len(text),
                    *_compressed_sizes(text, compressor, chunk_bytes),
                    _index_of_coincidence(text),
                )
                for text in texts.to_pylist()
            ]
            yield pa.array(rows, _METRICS_TYPE)

    min_ratio, max_ratio = rules.limits(F.col("n_bytes"), F.col("width"))
    chunk_bounds = rules.limits(F.lit(rules.chunk_bytes), F.col("width"))
    outlier_chunks = F.filter(
        "packed_chunks", lambda size: ~(size / rules.chunk_bytes).between(*chunk_bounds)
    )
    outlier_fraction = F.size(outlier_chunks) / F.greatest(
        F.size("packed_chunks"), F.lit(1)
    )
    ratio = F.try_divide("packed_bytes", "n_bytes")
    is_too_short = F.col("n_words") < rules.min_words
    exceeds_repeat_limit = 100 * F.col(
        "n_repeat_words"
    ) > rules.max_repeat_percent * F.col("n_words")
    reason = (
        F.when(is_too_short, "too_few_words")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(ratio < min_ratio, "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(outlier_fraction > rules.max_odd_chunk_share, "odd_chunks")
        .when(F.col("unevenness") < rules.min_unevenness, "random_characters")
    )
    new_columns = {name: F.col(name) for name in COUNT_COLUMNS} | {
        "base_failed": is_too_short | exceeds_repeat_limit,
        "kept": reason.isNull(),
        "ratio": ratio,
        "odd_chunk_share": outlier_fraction,
        "reason": reason,
    }
    with_metrics = docs.drop(*new_columns).select(
        F.struct("*"), _width(), metrics_udf(text_bytes())
    )
    with_metrics = with_metrics.toDF("doc", "width", "measures").select(
        "doc", "width", "measures.*"
    )
    return with_metrics.select(
        "doc.*", *(column.alias(name) for name, column in new_columns.items())
    )


def _width() -> Column:
    """Return the rounded average bytes per character, or null for empty text."""
    return F.round(
        F.try_divide(F.octet_length(text_or_empty()), F.length(text_or_empty()))
    ).cast("int")


def _interpolate_bands(bands: Bands, n_bytes: Column) -> tuple[Column, Column]:
    min_ratio, max_ratio = (F.lit(ratio) for ratio in bands[0][1:])
    for (start, low, high), (end, next_low, next_high) in pairwise(bands):
        clamped_length = F.least(F.greatest(n_bytes, F.lit(start)), F.lit(end))
        fraction = F.log(end / start, clamped_length / start)
        min_ratio = min_ratio + fraction * (next_low - low)
        max_ratio = max_ratio + fraction * (next_high - high)
    return min_ratio, max_ratio


def _narrow_bands(bands: Bands, cutoffs: Mapping[int, float]) -> Bands:
    """Raise the lower bounds of `bands`. `cutoffs` maps power-of-two lengths to the band fraction to trim."""
    lengths, lows, highs = zip(*bands)
    adjacent_lengths = {max(length // 2, 1) for length in cutoffs} | {
        2 * length for length in cutoffs
    }
    narrowed = []
    for length in sorted({*lengths, *cutoffs, *adjacent_lengths}):
        low, high = (
            float(np.interp(np.log(length), np.log(lengths), bounds))
            for bounds in (lows, highs)
        )
        narrowed.append((length, low + cutoffs.get(length, 0) * (high - low), high))
    return tuple(narrowed)


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    repeat_starts = np.flatnonzero(
        [trigram in repeated for trigram in trigrams] if repeated else []
    )
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        np.minimum(np.diff(repeat_starts, prepend=-3), 3).sum(),
    )


def _index_of_coincidence(text: bytes) -> float | None:
    """Return the probability that two non-whitespace bytes match, relative to a uniform distribution."""
    word_bytes = np.frombuffer(text.translate(None, _WHITE_SPACE), np.uint8)
    if len(word_bytes) < 2:
        return None
    counts = np.bincount(word_bytes)
    return float(
        counts
        @ (counts - 1)
        / (len(word_bytes) * (len(word_bytes) - 1))
        * np.count_nonzero(counts)
    )


def _compressed_sizes(
    text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple[int, list[int]]:
    """Return the compressed sizes of a text and its chunks. The last chunk may overlap to stay full length."""
    starts = (
        [*range(0, len(text) - chunk_bytes, chunk_bytes), len(text) - chunk_bytes]
        if len(text) > chunk_bytes
        else []
    )
    chunk_sizes = [
        len(compressor.compress(text[start : start + chunk_bytes])) for start in starts
    ]
    return len(compressor.compress(text)), chunk_sizes
