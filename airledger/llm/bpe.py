"""Byte-level BPE encoding and decoding using a token rank file.

Each text is pre-tokenized into pieces with a regex. Within a piece, the adjacent token pair with the
lowest merge rank is merged, leftmost first, until no mergeable pair remains. A segment tree over the
piece's byte positions holds that pair at its root, and each merge updates three leaves in O(log n), so
even a million-byte piece is encoded in O(n log n).

Each task encodes the distinct pieces of a sub-batch once, and vectorizes merges across pieces of similar
length by storing their trees as rows of one array. When too few pieces remain, it uses a scalar loop.
"""

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.llm.corpus import split_batches, text_or_empty

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. They are split as unassigned characters, matching tiktoken,
# so that token IDs stay stable when `regex` updates its Unicode tables.
NEWER_CODE_POINTS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 "
    "16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 "
    "191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE "
    "1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 "
    "3D000-3FC3F"
)
_NEWER_CHARACTER = (
    "["
    + regex.sub(r"(\w+) ?", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS)
    + "]"
)

# Sentinel for an empty token position and for the rank of an unmergeable pair.
NO_RANK = (1 << 31) - 1

# Byte positions per merge batch, sized so that the segment trees fit in the CPU cache.
MERGE_POSITIONS = 1 << 15

# Break-even point: one vectorized merge step costs about this many scalar steps.
MIN_PIECES_TOGETHER = 10


class Tokenizer:
    """BPE tokenizer without special tokens. Its tables (a few MB for 50,000 tokens) are serialized with tasks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges), (NO_RANK << 32 | NO_RANK, NO_RANK)]
        ).T.copy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, column: str = "text") -> Column:
        """Encode text as token IDs. Null yields an empty array, and invalid UTF-8 is replaced with U+FFFD."""

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._encode, split_batches(batches))

        return encode_udf(F.make_valid_utf8(text_or_empty(column)))

    def decode(self, column: str = "token_ids") -> Column:
        """Decode token IDs to bytes. A null array yields empty bytes, and any unknown ID yields null."""

        @F.arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode, split_batches(batches))

        return decode_udf(F.coalesce(column, F.array()))

    def round_trip(self, column: str = "text") -> Column:
        """Return a struct of `token_ids` and their `decoded` bytes, using one Python worker instead of two."""

        @F.arrow_udf("token_ids array<int>, decoded binary")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(self._encode, split_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], names=["token_ids", "decoded"]
                )

        return round_trip_udf(F.make_valid_utf8(text_or_empty(column)))

    def _encode(self, texts: pa.Array) -> pa.Array:
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTER).to_pylist()
        pieces = pa.array(
            map(self._split, texts.to_pylist(), has_newer_chars), pa.list_(pa.string())
        )
        dict_encoded = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        """Pre-tokenize `text`, masking `NEWER_CODE_POINTS` with a noncharacter during matching."""
        if not has_newer_chars:
            return self._pattern.findall(text)
        masked = regex.sub(_NEWER_CHARACTER, "\uffff", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(
            _to_list_array(pc.list_value_length(id_lists).to_numpy(), tokens), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs for each piece. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_RANK).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        depths = np.where(
            vocab_ids == NO_RANK, np.ceil(np.log2(np.maximum(lengths, 2))), 0
        ).astype(int)
        order, encoded = [np.flatnonzero(depths == 0)], []
        encoded.append(_to_list_array(np.ones_like(order[0]), vocab_ids[order[0]]))
        for depth in np.unique(depths[depths > 0]):
            bucket = np.flatnonzero(depths == depth)
            batch_size = max(MERGE_POSITIONS >> depth, 1)
            for batch_indices in np.split(
                bucket, range(batch_size, len(bucket), batch_size)
            ):
                batch_bytes = b"".join(
                    pieces.take(batch_indices).to_numpy(zero_copy_only=False)
                )
                tokens = np.full((len(batch_indices), 1 << depth), NO_RANK)
                is_filled = np.arange(1 << depth) < lengths[batch_indices, None]
                tokens[is_filled] = self._byte_ids[np.frombuffer(batch_bytes, np.uint8)]
                tokens = self._merge(tokens)
                order.append(batch_indices)
                encoded.append(
                    _to_list_array(
                        (tokens != NO_RANK).sum(axis=1),
                        tokens[tokens != NO_RANK].astype(np.int32),
                    )
                )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(order)))

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        """Apply all possible BPE merges to each row. Each token is stored at the position of its first byte."""
        n_pieces, width = tokens.shape
        # A trailing sentinel column acts as the out-of-bounds neighbour at both ends.
        tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=NO_RANK)
        before = np.tile(np.arange(-1, width), (n_pieces, 1))
        after = np.minimum(before + 2, width)
        trees = MinSegmentTrees(self._rank(tokens[:, :-1], tokens[:, 1:]))
        rows = np.arange(n_pieces)
        while (
            len(rows := rows[trees.minimum(rows)[0] != NO_RANK]) >= MIN_PIECES_TOGETHER
        ):
            merged_id, pos = trees.minimum(rows)
            left = before[rows, pos]
            removed = after[rows, pos]
            right = after[rows, removed]
            tokens[rows, pos], tokens[rows, removed] = merged_id, NO_RANK
            after[rows, pos], before[rows, right] = right, pos
            trees.update(rows, removed, NO_RANK)
            trees.update(rows, pos, self._rank(merged_id, tokens[rows, right]))
            trees.update(
                rows,
                np.where(left < 0, removed, left),
                self._rank(tokens[rows, left], merged_id),
            )
        for row in rows:
            self._merge_alone(
                trees.of_row(row),
                *(memoryview(array[row]) for array in (tokens, before, after)),
            )
        return tokens

    def _merge_alone(
        self,
        tree: "MinimumTree",
        tokens: memoryview,
        before: memoryview,
        after: memoryview,
    ):
        """Finish merging a single piece in place. This is the scalar fallback for `_merge`."""

        def get_pair_rank(left: int, right: int) -> int:
            index = self._pairs.searchsorted(pair := left << 32 | right)
            return (
                self._pair_ranks.item(index)
                if self._pairs.item(index) == pair
                else NO_RANK
            )

        merged_id, pos = tree.minimum()
        while merged_id != NO_RANK:
            left, removed = before[pos], after[pos]
            right = after[removed]
            tokens[pos], tokens[removed] = merged_id, NO_RANK
            after[pos], before[right] = right, pos
            tree.update(removed, NO_RANK)
            tree.update(
                removed if left < 0 else left, get_pair_rank(tokens[left], merged_id)
            )
            tree.update(pos, get_pair_rank(merged_id, tokens[right]))
            merged_id, pos = tree.minimum()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank, which is also the ID of the merged token."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )


class MinSegmentTrees:
    """One min segment tree per row of a rank array. The array width must be a power of two.

    Node n has children 2n and 2n + 1. Each node packs a rank into its high 32 bits and a position into its
    low 32 bits, so the integer minimum selects the lowest rank and breaks ties by leftmost position.
    """

    def __init__(self, ranks: np.ndarray):
        self._width = width = ranks.shape[1]
        self._levels = np.arange(width.bit_length())[:, None]
        nodes = np.zeros((len(ranks), 2 * width), np.int64)
        nodes[:, width:] = ranks << 32 | np.arange(width)
        while width := width // 2:
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def minimum(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of `rows`."""
        roots = self._nodes[2 * self._width * rows + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf's rank in each of `rows` and recompute its ancestors."""
        path = 2 * self._width * rows + (self._width + positions >> self._levels)
        leaf_and_siblings = np.vstack(
            [ranks << 32 | positions, self._nodes[path[:-1] ^ 1]]
        )
        self._nodes[path] = np.minimum.accumulate(leaf_and_siblings)

    def of_row(self, row: int) -> "MinimumTree":
        """Return a view of one row's tree that shares the underlying node buffer."""
        return MinimumTree(memoryview(self._nodes.reshape(-1, 2 * self._width)[row]))


class MinimumTree:
    """Scalar view of one tree in `MinSegmentTrees` that avoids the overhead of array operations."""

    def __init__(self, nodes: memoryview):
        self._nodes, self._width = nodes, len(nodes) // 2

    def minimum(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], 1 << 32)

    def update(self, position: int, rank: int) -> None:
        """Set one leaf's rank and recompute its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = self._width + position
        min_value = rank << 32 | position
        while node and nodes[node] != min_value:
            nodes[node] = min_value
            min_value = min(min_value, nodes[node ^ 1])
            node = node >> 1


def _to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split `values` into consecutive lists with the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
