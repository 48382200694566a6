"""Approximate passage matching based on the q-gram lemma (Rasmussen et al., 2006).

A substring of m characters that occurs with at most e edits shares at least m + 1 - q(e + 1) of its
q-grams with the text, all within e + 1 adjacent diagonals. Only these candidate bands are aligned.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hangarlake.llm.ragged import Ragged, concat_ranges

# Sentinel that delimits texts and never matches.
SEPARATOR = np.uint32(sys.maxunicode + 1)
_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 18
_CELLS_PER_BATCH = 1 << 21
_STARTS_PER_BATCH = 2048


class Matches(NamedTuple):
    """Parallel arrays of full or partial matches: ``passage`` index, ``[start, end)`` span and number of ``edits``."""

    passage: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold letters and digits, and collapse each run of other characters into one space.

    Returns the normalized code points and their indices in the input.
    """
    fold_table = np.zeros(SEPARATOR + 1, np.uint32)
    fold_table[codes] = _SPACE
    for code in np.flatnonzero(fold_table[:SEPARATOR]).tolist():
        if unicodedata.category(chr(code))[0] in "LMN":
            fold_table[code] = ord(chr(code).casefold()[0])
    fold_table[SEPARATOR] = SEPARATOR
    characters = fold_table[codes]
    is_non_space = characters != _SPACE
    source_indices = np.flatnonzero(
        is_non_space | np.concatenate([[False], is_non_space])[:-1]
    )
    return characters[source_indices], source_indices


class QGramIndex:
    """A q-gram index over normalized ``passages``, with the maximum edits for each given by ``edit_budgets``.

    ``min_match_chars``, which must be non-decreasing, enables partial matches: a substring at any offset
    matches with e edits, up to its passage's budget, if it has at least ``min_match_chars[e]`` characters.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        edit_budgets: Sequence[int],
        q: int,
        min_match_chars: Sequence[int] = (),
    ):
        self._q = q
        self._passages = Ragged.of_rows(passages)
        self._budgets = np.array(edit_budgets)
        self._lengths = self._passages.sizes
        self._stretch_chars = min_match_chars
        self.most_edits = int(self._budgets.max())
        self._needed = self._lengths.copy()
        for edits in range(self.most_edits + 1):
            min_shared_qgrams = (
                self._shortest(self._lengths, edits) + 1 - q * (edits + 1)
            )
            np.minimum(
                self._needed,
                min_shared_qgrams,
                out=self._needed,
                where=edits <= self._budgets,
            )
        if self._needed.min() < 1:
            raise ValueError(
                "a budget is so large that its passage need not share any q-gram"
            )
        self._longest_match = int(self._lengths.max()) + self.most_edits

        offsets = self._passages.positions()
        passage_ids = np.repeat(np.arange(len(passages)), self._lengths)
        qgram_starts = np.flatnonzero(offsets + q <= self._lengths[passage_ids])
        # Hash collisions only add false-positive hits, so the filter does not need to resolve them.
        self._slot_bits = (8 * len(qgram_starts)).bit_length()
        slots = self._slots(self._passages.values)[qgram_starts]
        self._first_entry = np.cumsum(
            np.bincount(slots + 1, minlength=(1 << self._slot_bits) + 1), dtype=np.int32
        )
        # An entry plus a text position packs the passage ID in the high 32 bits and the diagonal in the low 32 bits.
        self._entries = ((passage_ids << 32) + self._longest_match - offsets)[
            qgram_starts[np.argsort(slots)]
        ]

    def search(self, text: np.ndarray) -> Matches:
        """Return the best alignment of each occurrence, scored as its length minus q per edit.

        An alignment is dropped as a duplicate if its midpoint falls within a better one of the same passage.
        """
        bands = np.concatenate([np.empty((2, 0), np.int64), *self._bands(text)], axis=1)
        bands = bands[:, np.argsort(self._lengths[bands[0]], kind="stable")]
        batch_size = max(
            1, _CELLS_PER_BATCH // (self._longest_match * (3 * self.most_edits + 1))
        )
        alignments = []
        for batch_start in range(0, bands.shape[1], batch_size):
            alignments.extend(
                self._align(text, *bands[:, batch_start : batch_start + batch_size])
            )

        matches = []
        passage_by_position = np.full(len(text), -1, np.int32)
        for passage_id, _, start, end, edits in sorted(alignments):
            start, end = max(start, 0), min(end, len(text))
            if passage_by_position[(start + end) // 2] != passage_id:
                passage_by_position[start:end] = passage_id
                matches.append((passage_id, start, end, edits))
        return Matches(*np.array(matches, np.int64).reshape(-1, 4).T)

    def _shortest(self, lengths: np.ndarray, edits: int) -> np.ndarray:
        """Return, for each passage length, the minimum match length that allows ``edits`` edits."""
        return (
            np.minimum(lengths, self._stretch_chars[edits])
            if edits < len(self._stretch_chars)
            else lengths
        )

    def _slots(self, text: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(text) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += text[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> np.uint32(32 - self._slot_bits)).astype(np.intp)

    def _bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage IDs and lowest diagonals of the candidate bands, 3e + 1 wide, that contain all alignments.

        The text is scanned in overlapping windows with a bounded number of hits, even if it is highly repetitive.
        """
        slots = self._slots(text)
        entry_starts = self._first_entry[slots]
        counts = self._first_entry[1:][slots] - entry_starts
        cum_hits, stop = np.cumsum(counts), 0
        while stop < len(slots):
            start = max(stop - self._longest_match, 0)
            stop = max(
                np.searchsorted(cum_hits, cum_hits[stop] + _HITS_AT_ONCE),
                stop + self._longest_match,
            )
            pos = start + np.flatnonzero(counts[start:stop])
            hits = np.sort(
                self._entries[concat_ranges(entry_starts[pos], counts[pos])]
                + np.repeat(pos, counts[pos])
            )

            # Each hit starts a band. Hits are sorted, so it has n hits if the n-th from its start is still in range.
            min_hits = self._needed.min()
            first = np.flatnonzero(
                hits[min_hits - 1 :] - hits[: max(len(hits) - min_hits + 1, 0)]
                <= self.most_edits
            )
            passage_ids = hits[first] >> 32
            last = first + self._needed[passage_ids] - 1
            edit_budgets = self._budgets[passage_ids]
            has_enough_hits = (last < len(hits)) & (
                hits.take(last, mode="clip") - hits[first] <= edit_budgets
            )
            band_keys = hits[first] - (hits[first] & 0xFFFFFFFF) % (edit_budgets + 1)
            passage_ids, diagonals = np.divmod(
                np.unique(band_keys[has_enough_hits]), 1 << 32
            )
            yield passage_ids, diagonals - self._longest_match - self._budgets[
                passage_ids
            ]

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, lowest_diagonals: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the passage ID, cost, start, end and edits of the best alignment per band and end position."""
        lengths = self._lengths[passage_ids]
        edit_budgets = self._budgets[passage_ids]
        width = 3 * self.most_edits + 1
        rows = np.arange(lengths.max() + 1, dtype=np.int32)
        passage_chars = self._passages.values.take(
            self._passages.offsets[passage_ids, None] + rows, mode="clip"
        )
        passage_chars[rows >= lengths[:, None]] = SEPARATOR + 1
        pos = lowest_diagonals[:, None] + np.arange(len(rows) + width - 1)
        text_chars = np.where(
            (pos >= 0) & (pos < len(text)), text.take(pos, mode="clip"), SEPARATOR
        )
        is_match = (
            sliding_window_view(text_chars, len(rows), axis=1) == passage_chars[:, None]
        )

        can_start = self._possible_starts(is_match, lengths, edit_budgets)
        active_bands = np.flatnonzero(can_start.any(axis=1))
        passage_ids = passage_ids[active_bands]
        lowest_diagonals = lowest_diagonals[active_bands]
        mismatch_rows = np.where(is_match[active_bands], rows[-1], rows)
        next_mismatch = np.minimum.accumulate(mismatch_rows[..., ::-1], axis=2)[
            ..., ::-1
        ]
        candidates = np.argwhere(can_start[active_bands])
        for batch_start in range(0, len(candidates), _STARTS_PER_BATCH):
            batch = candidates[batch_start : batch_start + _STARTS_PER_BATCH]
            bands, costs, starts, ends, edits = self._extend(
                next_mismatch, passage_ids, *batch.T
            )
            cost_order = np.lexsort((edits, starts, costs))
            best = cost_order[
                np.unique((bands << 32 | ends)[cost_order], return_index=True)[1]
            ]
            offsets = lowest_diagonals[bands]
            yield from np.transpose(
                [passage_ids[bands], costs, offsets + starts, offsets + ends, edits]
            )[best].tolist()

    def _possible_starts(
        self, is_match: np.ndarray, lengths: np.ndarray, edit_budgets: np.ndarray
    ) -> np.ndarray:
        """Return a (band, passage row) mask of possible match starts. ``is_match`` has axes (band, diagonal, row).

        Reapplies the q-gram lemma with half-size grams: one edit invalidates at most ``gram_size`` of them.
        """
        gram_size = (self._q + 1) // 2
        rows = np.arange(is_match.shape[2])
        gram_matches = is_match
        for offset in range(1, gram_size):
            gram_matches = gram_matches[..., :-1] & is_match[..., offset:]
        cum_misses = np.cumsum(
            np.pad(~gram_matches.any(axis=1), ((0, 0), (1, len(rows)))),
            axis=1,
            dtype=np.int32,
        )
        miss_windows = sliding_window_view(cum_misses, len(rows), axis=1)
        can_start = np.zeros((len(is_match), len(rows)), bool)
        for edits in range(edit_budgets.max() + 1):
            min_lengths = self._shortest(lengths, edits)
            misses = (
                miss_windows[np.arange(len(is_match)), min_lengths + 1 - gram_size]
                - miss_windows[:, 0]
            )
            last_start = np.where(edits <= edit_budgets, lengths - min_lengths, -1)
            can_start |= (misses <= gram_size * edits) & (rows <= last_start[:, None])
        return can_start

    def _extend(
        self,
        next_mismatch: np.ndarray,
        passage_ids: np.ndarray,
        bands: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Extend a batch of start rows to the furthest-reaching alignment for each edit count (Ukkonen, 1985).

        Returns the band, cost, start, end and edits of alignments that meet the minimum length, with positions
        relative to the band's lowest diagonal. Each cell stores ``row * width`` minus its start diagonal, so one
        maximum tracks both. Extension stops at the end of the passage or when its edit budget is exhausted.
        """
        width = next_mismatch.shape[1]
        diagonals = np.arange(width)
        cells = starts[:, None] * width - diagonals
        alignments = []
        for edits in range(self.most_edits + 1):
            start_diags = -cells % width
            end_rows = next_mismatch[
                bands[:, None], diagonals, (cells + start_diags) // width
            ].astype(np.int64)
            cells = end_rows * width - start_diags

            lengths = self._lengths[passage_ids[bands]]
            furthest = (np.arange(len(cells)), cells.argmax(axis=1))
            stops = end_rows[furthest]
            costs = self._q * edits - (stops - starts)
            is_long_enough = stops - starts >= self._shortest(lengths, edits)
            columns = [
                bands,
                costs,
                starts + start_diags[furthest],
                stops + furthest[1],
                np.full(len(bands), edits),
            ]
            alignments.append(np.array(columns)[:, is_long_enough])
            is_active = (stops < lengths) & (edits < self._budgets[passage_ids[bands]])
            if not is_active.any():
                break
            bands = bands[is_active]
            starts = starts[is_active]
            prev_cells = cells[is_active]
            cells = prev_cells + width
            np.maximum(cells[:, :-1], prev_cells[:, 1:] + width, out=cells[:, :-1])
            np.maximum(cells[:, 1:], prev_cells[:, :-1], out=cells[:, 1:])
        return np.concatenate(alignments, axis=1)
