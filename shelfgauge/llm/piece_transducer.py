"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The input is composed with three automata, in order:

1. The normaliser.
2. The lexicon: a loop over a byte trie that emits a piece's id after consuming the piece. An
   out-of-vocabulary character takes a fallback arc, which emits its bytes or the unknown id.
3. For BPE models, an acceptor whose state is the previous piece. It assigns infinite weight to
   adjacent pieces that BPE merging could never produce. Exactly one path remains, which is the
   BPE encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

In a unigram model, a piece's weight is its negative log probability. For both model types, the
encoding is the shortest path. The search is vectorised over the distinct words in a batch, one
byte position at a time. A user-defined piece is treated as a separate word with a zero-weight arc,
so it always encodes to a single token.
"""

import math
import re
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfgauge.llm import arrays
from shelfgauge.llm.piece_model import PieceType, PieceModel, compile_longest_match
from shelfgauge.llm.workers import text_slices

# In a unigram model, a fallback arc's weight is the maximum piece weight plus this penalty.
_FALLBACK_PENALTY = 10.0
_ARC_CACHE_SIZE = 1 << 20
_LATTICE_BYTES = 64 * 1024
# The search is vectorised across words for this many leading bytes.
_SWEPT_DEPTHS = 128
_TEXT_PIECE_TYPES = (PieceType.NORMAL, PieceType.USER_DEFINED)
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _MergeState(NamedTuple):
    """One step in a piece's BPE merge history: its outer symbols and the next merge's score."""

    first: str
    last: str
    next_score: float


class _MergeAcceptor:
    """Checks which pieces may be adjacent in a BPE encoding. Arcs are computed lazily."""

    def __init__(self, labels: list[str], scores: dict[str, float]) -> None:
        self._labels, self._scores = labels, scores
        self._history_of = cache(lambda label: self._history(labels[label]))
        self._pairs = np.full(_ARC_CACHE_SIZE, -1, np.int64)
        self._allowed = np.zeros(_ARC_CACHE_SIZE, bool)

    def can_form(self, text: str) -> bool:
        """Return whether BPE merges the characters of ``text`` into a single piece."""
        return self._history(text)[-1].first == text

    def allows(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        pairs = prev_labels.astype(np.int64) * len(self._labels) + labels
        slots = (pairs * 0x9E3779B1 >> 16) & (_ARC_CACHE_SIZE - 1)
        allowed = self._allowed[slots]
        if len(misses := np.flatnonzero(self._pairs[slots] != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = [
                self.stay_apart(*divmod(p, len(self._labels)))
                for p in new_pairs.tolist()
            ]
            allowed[misses] = np.array(results)[inverse]
            # New pairs may collide on a cache slot, so cache only the stored pair's result.
            self._pairs[slots[misses]] = pairs[misses]
            cached = misses[self._pairs[slots[misses]] == pairs[misses]]
            self._allowed[slots[cached]] = allowed[cached]
        return allowed

    def _history(self, text: str) -> list[_MergeState]:
        symbols, history = list(text), []
        while symbols:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            history.append(
                _MergeState(
                    symbols[0], symbols[-1], best := max(scores, default=-math.inf)
                )
            )
            if best == -math.inf:
                break
            pos = scores.index(best)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return history

    def stay_apart(self, left_label: int, right_label: int) -> bool:
        """Return whether both pieces form before any merge spans them. Ties merge leftmost first."""
        lefts = iter(self._history_of(left_label))
        rights = iter(self._history_of(right_label))
        left = next(lefts, None)
        right = next(rights, None)
        while left and right:
            boundary_score = self._scores.get(left.last + right.first, -math.inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score >= right.next_score:
                left = next(lefts, None)
            else:
                right = next(rights, None)
        return True


class _ViterbiSearch:
    """Tracks the shortest distance to each lattice state, and its best arc's label and length.

    The acceptor state is not stored separately, as at most one accepted path reaches each state.
    """

    def __init__(
        self,
        initial: np.ndarray,
        weights: np.ndarray,
        acceptor: _MergeAcceptor | None,
        none: int,
    ) -> None:
        self._weights, self._acceptor = weights, acceptor
        self._distances = np.where(initial, 0.0, np.inf)
        self.labels = np.full(len(initial), none, np.int32)
        self.lengths = np.zeros(len(initial), np.int32)

    def relax_together(
        self, sources: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> None:
        """Relax a batch of arcs that start at the same depth and so have distinct target states."""
        costs = self._distances[sources] + self._weights[labels]
        shorter = np.flatnonzero(costs < self._distances[sources + lengths])
        if self._acceptor:
            shorter = shorter[
                self._acceptor.allows(self.labels[sources[shorter]], labels[shorter])
            ]
        targets = sources[shorter] + lengths[shorter]
        self._distances[targets] = costs[shorter]
        self.labels[targets], self.lengths[targets] = labels[shorter], lengths[shorter]

    def relax_in_turn(
        self, sources: list[int], lengths: list[int], labels: list[int]
    ) -> None:
        """Relax arcs sequentially, which is faster when only a few very long words remain."""
        tables = self._distances, self._weights, self.labels, self.lengths
        distances, weights, last_labels, last_lengths = map(memoryview, tables)
        is_allowed = (
            cache(self._acceptor.stay_apart) if self._acceptor else lambda *_: True
        )
        for source, length, label in zip(sources, lengths, labels, strict=True):
            target = source + length
            cost = distances[source] + weights[label]
            if cost < distances[target] and is_allowed(last_labels[source], label):
                distances[target], last_labels[target], last_lengths[target] = (
                    cost,
                    label,
                    length,
                )

    def states_on_paths(self, final_states: np.ndarray) -> np.ndarray:
        """Backtrack from ``final_states`` and return the sorted arc targets on the shortest paths."""
        on_path = np.zeros(len(self.lengths), bool)
        states = final_states
        while len(states := states[self.lengths[states] > 0]):
            on_path[states] = True
            states = states - self.lengths[states]
        return np.flatnonzero(on_path)


class PieceTransducer:
    """Encodes Arrow arrays of texts as lists of token ids, and decodes them."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        scores = {p.text: p.score for p in model.pieces if p.kind == PieceType.NORMAL}
        user_defined = {
            p.text for p in model.pieces if p.kind == PieceType.USER_DEFINED
        }
        self._user_defined = compile_longest_match(user_defined)
        # Arcs are labelled with piece ids. Fallback arcs use extra labels: one for each character
        # that occurs only inside longer pieces, and a final one for all other characters.
        labels = [p.text if p.kind in _TEXT_PIECE_TYPES else "" for p in model.pieces]
        labels += [*sorted(set("".join(scores)) - scores.keys() - user_defined), ""]
        self._other = len(labels) - 1
        self._acceptor = _MergeAcceptor(labels, scores) if model.is_bpe else None
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        weights = [
            1.0 if model.is_bpe else -scores.get(text, fallback_score)
            for text in labels
        ]
        self._weights = np.where(
            [text in user_defined for text in labels], 0.0, weights
        )
        self._compile_lexicon(labels, user_defined)
        self._compile_outputs()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null and empty texts yield empty lists."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = pa.array(
            map(self.model.normalizer, raw), pa.large_binary(), size=len(raw)
        )
        content, offsets = arrays.flatten_strings(normalized)
        boundaries = self._word_cuts(content, offsets)
        words = arrays.binary_array(content, boundaries).dictionary_encode()
        slices = text_slices(words.dictionary, _LATTICE_BYTES)
        paths = pa.concat_arrays(
            [self._shortest_paths(words.dictionary[s]) for s in slices]
        )
        ids_per_word = paths.take(words.indices)
        id_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return self._with_unknown_runs_merged(
            ids_per_word.values.to_numpy(), id_offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode token ids to text. Null and out-of-range ids are treated as the unknown id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self._surfaces)), flat, self._unknown_id
        )
        offsets = arrays.counts_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        # Control pieces emit nothing, but a UTF-8 sequence must not be decoded across one.
        boundaries = np.union1d(offsets, np.flatnonzero(self._is_control[flat]))
        joined = pc.binary_join(
            arrays.list_array(boundaries, self._surfaces.take(flat)), b""
        )
        segments = [_decode_utf8(content) for content in joined.to_pylist()]
        rows = zip(
            pairwise(np.searchsorted(boundaries, offsets)),
            pairwise(offsets),
            strict=True,
        )
        texts = [
            "".join(segments[first:last])[self._prefix_length(flat[start:stop]) :]
            for (first, last), (start, stop) in rows
        ]
        return pa.array(texts, pa.string())

    def _compile_lexicon(self, labels: list[str], user_defined: set[str]) -> None:
        """Build the trie. Transition ``i``, keyed by state and byte, leads to state ``i + 1``."""
        transitions: dict[int, int] = {}
        outputs: dict[int, int] = {}
        can_join = np.zeros((256, 256), bool)
        can_join[:, 0x80:0xC0] = True
        for label, text in enumerate(labels):
            needs_merges = self._acceptor and text not in user_defined
            if text and (not needs_merges or self._acceptor.can_form(text)):
                state = 0
                for byte in text.encode():
                    state = transitions.setdefault(
                        state * 256 + byte, len(transitions) + 1
                    )
                outputs[state] = label
                for pair in pairwise(text.encode()):
                    can_join[pair] = True
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        self._outputs = np.int32(
            [outputs.get(state, -1) for state in range(len(transitions) + 1)]
        )
        self._joined = can_join.ravel()

    def _compile_outputs(self) -> None:
        pieces = self.model.pieces
        self._unknown_id = next(
            i for i, p in enumerate(pieces) if p.kind == PieceType.UNKNOWN
        )
        self._byte_ids = np.full(256, self._unknown_id, np.int32)
        surfaces = [
            p.text.encode() if p.kind in _TEXT_PIECE_TYPES else b"" for p in pieces
        ]
        surfaces[self._unknown_id] = self.model.unknown_surface.encode()
        for piece_id, piece in enumerate(pieces):
            if piece.kind == PieceType.BYTE:
                byte = int(piece.text.strip("<>"), 16)
                self._byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in pieces]
        )

    def _word_cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundaries shared by all paths, so duplicate words are encoded only once.

        Boundaries fall between characters that no piece spans, and around user-defined pieces.
        Overlapping user-defined pieces are resolved by leftmost-longest match.
        """
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._joined[
            (content[:-1].astype(np.uint16) << 8) | content[1:]
        ]
        is_boundary[offsets] = True
        if self._user_defined:
            for text_span in pairwise(offsets.tolist()):
                for match in self._user_defined.finditer(content.data, *text_span):
                    start, stop = match.span()
                    is_boundary[start:stop] = False
                    is_boundary[start] = is_boundary[stop] = True
        return np.flatnonzero(is_boundary)

    def _lattice(self, content: np.ndarray, remaining: np.ndarray) -> list[np.ndarray]:
        """Compose words with the lexicon and return each arc's source state, byte length and label.

        ``remaining`` is the number of bytes from each state to the end of its word.
        """
        is_word_start = np.roll(remaining, 1) == 0
        boundaries = np.flatnonzero((content & 0xC0 != 0x80) | is_word_start)
        char_widths = np.zeros(len(content), np.int32)
        char_widths[boundaries[:-1]] = np.diff(boundaries)
        needs_fallback = (char_widths > 0) & (remaining > 0)
        starts = np.flatnonzero(needs_fallback)
        states = np.zeros_like(starts)
        arcs = []
        length = 0
        while len(starts):
            states = (
                self._transitions.get_indexer(states * 256 + content[starts + length])
                + 1
            )
            length += 1
            labels = self._outputs[states]
            matches = np.flatnonzero(labels >= 0)
            sources = starts[matches]
            arcs.append(
                (sources, np.full(len(matches), length, np.int32), labels[matches])
            )
            needs_fallback[sources[char_widths[sources] == length]] = False
            active = np.flatnonzero((states > 0) & (remaining[starts] > length))
            starts, states = starts[active], states[active]
        sources = np.flatnonzero(needs_fallback)
        arcs.append(
            (
                sources,
                char_widths[sources],
                np.full(len(sources), self._other, np.int32),
            )
        )
        return [np.concatenate(column) for column in zip(*arcs, strict=True)]

    def _shortest_paths(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids on the minimum-weight path through each word."""
        content, offsets = arrays.flatten_strings(words)
        # A word has one state before each byte and one at its end.
        content = np.insert(content, offsets[1:], 0)
        sizes = np.diff(offsets) + 1
        depths = arrays.concat_ranges(0, sizes)
        lattice = self._lattice(content, np.repeat(sizes - 1, sizes) - depths)
        arc_depths = depths[lattice[0]].astype(np.min_scalar_type(sizes.max(initial=0)))
        arc_order = np.argsort(arc_depths, kind="stable")
        arcs_per_depth = np.bincount(arc_depths)

        search = _ViterbiSearch(depths == 0, self._weights, self._acceptor, self._other)
        depth_offsets = arrays.counts_to_offsets(
            arcs_per_depth[:_SWEPT_DEPTHS]
        ).tolist()
        for start, stop in pairwise(depth_offsets):
            search.relax_together(
                *(column[arc_order[start:stop]] for column in lattice)
            )
        for start in range(depth_offsets[-1], len(arc_order), _LATTICE_BYTES):
            arcs = arc_order[start : start + _LATTICE_BYTES]
            search.relax_in_turn(*(column[arcs].tolist() for column in lattice))

        word_offsets = arrays.counts_to_offsets(sizes)
        ends = search.states_on_paths(word_offsets[1:] - 1)
        ids, counts = self._written(
            content, ends, search.lengths[ends], search.labels[ends]
        )
        id_offsets = arrays.counts_to_offsets(counts)[
            np.searchsorted(ends, word_offsets)
        ]
        return arrays.list_array(id_offsets, ids)

    def _written(
        self,
        content: np.ndarray,
        ends: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emitted ids and the id count per arc. Fallback arcs emit one id per byte."""
        is_fallback = labels >= len(self.model.pieces)
        counts = np.where(is_fallback, lengths, 1)
        ids = np.repeat(labels, counts)
        byte_positions = arrays.concat_ranges(
            (ends - lengths)[is_fallback], lengths[is_fallback]
        )
        ids[np.repeat(is_fallback, counts)] = self._byte_ids[content[byte_positions]]
        return ids, counts

    def _with_unknown_runs_merged(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        unknown_idx = np.flatnonzero(ids == self._unknown_id)
        duplicate_idx = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], offsets
        )
        offsets = offsets - np.searchsorted(duplicate_idx, offsets)
        return arrays.list_array(offsets, np.delete(ids, duplicate_idx))

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Return the number of leading spaces in the decoded text that come from the normaliser."""
        normalizer, length = self.model.normalizer, 0
        for piece in map(self.model.pieces.__getitem__, ids):
            if piece.kind == PieceType.CONTROL:
                continue
            if normalizer.adds_prefix or normalizer.trims_spaces:
                length += piece.text.startswith(" ")
            if piece.text != " " or not normalizer.trims_spaces:
                break
        return length


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))
