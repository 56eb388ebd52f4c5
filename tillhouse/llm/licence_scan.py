"""Licence notice detection with a generalised suffix automaton, tolerant of edits and insertions.

All templates share one automaton, so each text is scanned once regardless of the number of templates.
The scan yields the longest template substring that ends at each word. Sufficiently long matches that
occur in order in both the text and a template are chained, and each chain is scored by the fraction
of the template it covers. Related licences share most of their wording, so among overlapping chains
only the one covering the most words is kept. Rows are processed independently, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.licence_notices import NOTICES, PHRASES
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.words import Words, iter_slices

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SPAN_FIELDS = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct(_SPAN_FIELDS))),
        ("notices", pa.list_(pa.struct([*_SPAN_FIELDS, ("coverage", pa.float64())]))),
    ]
)
_FINDINGS_DDL = """n_words long, phrases array<struct<label: string, start: long, end: long>>,
    notices array<struct<label: string, start: long, end: long, coverage: double>>"""


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches into notices.

    A match must span at least `min_match` words, or the whole template if that is shorter, and may
    start up to `max_gap` words after the previous match. A chain is reported if it covers at least
    `min_coverage` of its template. Templates of up to `exact_up_to` words must match exactly, because
    a single word can change the licence.
    """

    min_match: int = 4
    max_gap: int = 30
    min_coverage: float = 0.7
    exact_up_to: int = 12


def scan_licences(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and the `phrases` and `notices` found in its text.

    Both arrays are sorted by position and hold a `label` with zero-based `start` and exclusive `end`
    word offsets; notices also have a `coverage`. Every occurrence of a phrase is listed. Words are runs
    of digits, letters and non-ASCII characters, with A-Z lowercased. Texts are not truncated. A null or
    empty text has no words and no findings, and duplicate rows each produce a result. Ties between
    overlapping notices are broken by label. Empty input returns no rows.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenceScanner(notices, phrases, chaining)
        for texts in batches:
            yield pa.array(
                [
                    findings
                    for chunk in iter_slices(texts)
                    for findings in scanner.scan(texts[chunk])
                ],
                _FINDINGS_TYPE,
            )

    findings = arrow_udf(scan_batches, _FINDINGS_DDL)(col("text"))
    return documents.select("doc_id", findings.alias("found")).select(
        "doc_id", "found.*"
    )


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


class _NoticeMatch(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float
    covered: int


def _suppress_overlapping_notices(
    notices: list[_NoticeMatch],
) -> Iterator[_NoticeMatch]:
    """Yield notices best first, skipping any whose span is more than half covered by those already selected."""
    covered_positions = set()
    for notice in sorted(
        notices, key=lambda notice: (-notice.covered, -notice.coverage, notice.label)
    ):
        positions = range(notice.start, notice.end)
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            covered_positions.update(positions)
            yield notice


class _LicenceScanner:
    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        phrases: Sequence[tuple[str, str]],
        chaining: ChainingConfig,
    ):
        self.chaining = chaining
        self.n_phrases = len(phrases)
        self.labels = [label for label, _ in (*phrases, *notices)]
        words = Words.of(
            pa.array([text for _, text in (*phrases, *notices)], pa.string()),
            _WORD_TRANSLATION_TABLE,
        )
        encoded = words.to_arrow().dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary
        self.sizes = words.counts.tolist()
        self.automaton = SuffixAutomaton(
            [
                template_tokens.tolist()
                for template_tokens in np.split(tokens, words.bounds[1:-1])
            ]
        )
        self.pairs = np.unique(self._pairs(tokens)[words.places()[1:] > 0])
        self.needed = [
            (
                size
                if template_id < self.n_phrases or size <= chaining.exact_up_to
                else min(size, chaining.min_match)
            )
            for template_id, size in enumerate(self.sizes)
        ]
        self.shortest = max(min(self.needed, default=1), 1)

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return a (word count, phrases, notices) tuple for each text."""
        words = Words.of(texts, _WORD_TRANSLATION_TABLE)
        tokens = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matches = defaultdict(lambda: defaultdict(list))
        starts, ends = self._stretches(tokens, words.bounds)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            for template_id, *match in self._matches(
                tokens[start:end].tolist(), start - int(words.bounds[text_index])
            ):
                matches[text_index][template_id].append(match)
        return [
            (count, *self._findings(matches.get(i, {})))
            for i, count in enumerate(words.counts.tolist())
        ]

    def _pairs(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] << 32 | tokens[1:]

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of candidate spans. A match can only contain bigrams found in a template."""
        joins_previous = np.zeros(len(tokens) + 1, bool)
        bigrams = self._pairs(tokens)
        in_vocab_indices = np.flatnonzero(bigrams >= 0)
        joins_previous[in_vocab_indices + 1] = np.isin(
            bigrams[in_vocab_indices], self.pairs
        )
        joins_previous[bounds] = False
        if self.shortest > 1:
            in_span = joins_previous[:-1] | joins_previous[1:]
        else:
            in_span = tokens >= 0
        return (
            np.flatnonzero(in_span & ~joins_previous[:-1]),
            np.flatnonzero(in_span & ~joins_previous[1:]) + 1,
        )

    def _matches(
        self, tokens: list[int], offset: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield each template's longest match ending at each word, if it meets the minimum length.

        Each match is a tuple of (template id, end in the text, length, end in the template).
        """
        automaton = self.automaton
        for end, (state, length) in enumerate(
            automaton.matching_statistics(tokens), offset + 1
        ):
            seen_templates = set()
            for suffix in automaton.suffixes(state):
                length = min(length, automaton.longest[suffix])
                if length < self.shortest:
                    break
                for template_id, template_ends in automaton.ends[suffix].items():
                    if (
                        template_id not in seen_templates
                        and length >= self.needed[template_id]
                    ):
                        yield from (
                            (template_id, end, length, template_end)
                            for template_end in template_ends
                        )
                seen_templates.update(automaton.ends[suffix])

    def _findings(self, matches: dict[int, list]) -> tuple[list, list]:
        phrases, notices = [], []
        for template_id, template_matches in matches.items():
            label, template_size = self.labels[template_id], self.sizes[template_id]
            if template_id < self.n_phrases:
                phrases += [
                    (label, end - length, end) for end, length, _ in template_matches
                ]
            else:
                for covered, start, end, _ in self._chains(
                    template_matches, template_size
                ):
                    notices.append(
                        _NoticeMatch(
                            label, start, end, covered / template_size, covered
                        )
                    )
        notices = [notice[:4] for notice in _suppress_overlapping_notices(notices)]
        return tuple(
            sorted(spans, key=lambda span: (span[1:3], span[0]))
            for spans in (phrases, notices)
        )

    def _chains(self, matches: list, template_size: int) -> list[_MatchChain]:
        """Chain one template's matches and return the best chains that do not overlap in the text."""
        # A match is reported at every word it extends over, so deduplicate by start and keep the longest.
        maximal_matches = {
            (end - length, template_end - length): length
            for end, length, template_end in matches
        }
        chains, active_chains, max_gap = [], [], self.chaining.max_gap
        for (start, template_start), length in sorted(maximal_matches.items()):
            end, template_end = start + length, template_start + length
            active_chains = [
                chain for chain in active_chains if chain.end + max_gap >= start
            ]
            candidates = [_MatchChain(length, start, end, template_end)]
            for chain in active_chains:
                added_words = min(
                    length, end - chain.end, template_end - chain.template_end
                )
                if added_words > 0 and template_start <= chain.template_end + max_gap:
                    candidates.append(
                        _MatchChain(
                            chain.covered + added_words, chain.start, end, template_end
                        )
                    )
            active_chains.append(max(candidates))
            if active_chains[-1].covered >= self.chaining.min_coverage * template_size:
                chains.append(active_chains[-1])
        best_chains = []
        for chain in sorted(chains, key=lambda chain: (chain.start, -chain.covered)):
            if not best_chains or chain.start >= best_chains[-1].end:
                best_chains.append(chain)
            elif chain.covered > best_chains[-1].covered:
                best_chains[-1] = chain
        return best_chains
