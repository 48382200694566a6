"""Detect benchmark contamination in documents using approximate string matching."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.llm.corpus import map_text_blocks, text_hash, texts, valid_text
from hangarlake.llm.qgram_index import SEPARATOR, QGramIndex, code_points, normalize
from hangarlake.llm.ragged import Ragged
from hangarlake.operators.joins import lookup, union_all
from hangarlake.sources.scratch import materialize

_LEAK_COLUMNS = ("doc_id", "text_hash", "item_id", "start", "end", "edits")
_LEAKS_SCHEMA = ", ".join(f"{name} bigint" for name in _LEAK_COLUMNS)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a leak. Matching is case-insensitive and treats all word separators as equal.

    A passage is any substring of a benchmark item with a length from ``passage_chars`` up to twice that,
    or the whole item if it is shorter. Longer matches are detected through the passages they contain.
    A passage counts as leaked if it occurs with an edit distance of at most ``edit_percent`` percent of
    its length, and with fewer than one edit per ``q`` characters. Items shorter than ``least_chars`` are
    skipped because they would match by chance.
    """

    edit_percent: int = 10
    q: int = 8
    passage_chars: int = 100
    least_chars: int = 24

    def __post_init__(self) -> None:
        if not 1 <= self.q <= min(self.least_chars, self.passage_chars):
            raise ValueError("q must be from 1 to the length of the shortest passage")

    @property
    def longest_passage(self) -> int:
        return 2 * self.passage_chars - 1

    def sections(self, item: str) -> list[np.ndarray]:
        """Split the normalized item into bounded sections that overlap so every passage is fully contained in one."""
        characters = normalize(code_points(f"{item} "))[0][:-1]
        if len(characters) < self.least_chars:
            return []
        size = 4 * self.longest_passage
        overlap = self.longest_passage - 1
        return [
            characters[start : start + size]
            for start in range(0, max(1, len(characters) - overlap), size - overlap)
        ]

    def budget(self, num_chars: int) -> int:
        """Return the maximum edit distance allowed for a passage of up to ``num_chars`` characters."""
        num_chars = min(num_chars, self.longest_passage)
        return min(num_chars * self.edit_percent // 100, num_chars // self.q - 1)

    def index(self, sections: list[np.ndarray]) -> QGramIndex:
        lengths = range(self.passage_chars, self.longest_passage + 1)
        edit_counts = range(self.budget(self.longest_passage) + 1)
        min_lengths = [
            lengths[bisect_left(lengths, edits, key=self.budget)]
            for edits in edit_counts
        ]
        return QGramIndex(
            sections,
            [self.budget(len(section)) for section in sections],
            self.q,
            min_lengths,
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = 500_000,
    indexes_per_pass: int = 8,
) -> DataFrame:
    """Return one row per benchmark match, with ``doc_id``, ``text_hash``, ``item_id``, ``start``, ``end`` and ``edits``.

    ``start`` and ``end`` are zero-based code point offsets into the original text, with ``end`` exclusive.
    The search is exhaustive over full texts and all passages, and reports the best alignment of each match.
    A match that exceeds the edit budget of one passage, or spans several sections of a long item, can
    produce overlapping rows.

    Documents are never shuffled. The benchmark (``item_id``, ``text``) is split into indexes of at most
    ``index_chars`` characters (but at least one section), which use about 45 bytes per character. Each task
    holds up to ``indexes_per_pass`` indexes and reads and normalizes the texts once for all of them. Larger
    benchmarks require multiple passes.

    Null and empty texts on either side never match, and empty inputs produce no rows. Benchmark rows are
    deduplicated, but identical texts with different ids are reported separately. Every document row is
    searched, including duplicates. Null ids are preserved, and ``text_hash`` identifies the matched text.
    """
    if indexes_per_pass < 1:
        raise ValueError("indexes_per_pass must be positive")
    doc_texts = texts(docs, text_hash())
    indexes = _build_indexes(benchmark, rule, index_chars)
    pass_results = []
    while index_batch := list(islice(indexes, indexes_per_pass)):
        pass_results.append(
            materialize(
                map_text_blocks(
                    doc_texts, partial(_search_block, index_batch), _LEAKS_SCHEMA
                )
            )
        )
    return union_all(
        pass_results or [docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)]
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted matching ``item_ids`` for each row of ``docs``.

    ``leaks`` is joined on ``doc_id``, so ``contaminated`` is null for rows with a null id.
    """
    items_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return lookup(
        docs.select(F.col("doc_id").cast("bigint")), items_by_doc, ["doc_id"]
    ).selectExpr(
        "doc_id",
        "if(doc_id is null, null, item_ids is not null) as contaminated",
        "coalesce(item_ids, array()) as item_ids",
    )


def _build_indexes(
    benchmark: DataFrame, rule: LeakRule, index_chars: int
) -> Iterator[tuple[QGramIndex, list]]:
    """Yield size-bounded indexes that together cover every passage, each with the item ids of its sections."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_text("text")
    ).distinct()
    sections, item_ids, num_chars = [], [], 0
    for item_id, text in items.toLocalIterator():
        for section in rule.sections(text):
            if sections and num_chars + len(section) > index_chars:
                yield rule.index(sections), item_ids
                sections, item_ids, num_chars = [], [], 0
            sections.append(section)
            item_ids.append(item_id)
            num_chars += len(section)
    if sections:
        yield rule.index(sections), item_ids


def _search_block(
    indexes: list[tuple[QGramIndex, list]], block: pa.RecordBatch
) -> dict:
    # Concatenate the texts for a single search. The padding is wide enough that, within the edit budget,
    # matches can neither cross it nor overlap inside it.
    padding = np.full(2 * max(index.most_edits for index, _ in indexes) + 1, SEPARATOR)
    padded_texts = Ragged.of_rows(
        [
            np.concatenate([code_points(text), padding])
            for text in block["text"].to_pylist()
        ]
    )
    characters, source_offsets = normalize(padded_texts.values)
    doc_keys = list(zip(block["doc_id"].to_pylist(), block["text_hash"].to_pylist()))
    leaks = []
    for index, item_ids in indexes:
        for section, start, end, edits in zip(
            *(column.tolist() for column in index.search(characters))
        ):
            first, last = source_offsets[
                start + np.flatnonzero(characters[start:end] != SEPARATOR)[[0, -1]]
            ]
            row = np.searchsorted(padded_texts.offsets, first, "right") - 1
            text_start = padded_texts.offsets[row]
            leaks.append(
                (
                    *doc_keys[row],
                    item_ids[section],
                    first - text_start,
                    last + 1 - text_start,
                    edits,
                )
            )
    return {
        name: pa.array([leak[i] for leak in leaks], pa.int64())
        for i, name in enumerate(_LEAK_COLUMNS)
    }
