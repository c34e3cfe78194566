"""Detect licenses in text by matching marked-up templates word for word.

Case, punctuation and layout are ignored. Each template compiles to a word-level nondeterministic finite
automaton (NFA), in which optional regions can be skipped and replaceable regions accept either wildcard
words or one of several alternatives. All mandatory wording must match exactly: a single changed or
inserted word (such as "not") prevents a match.

Each NFA runs only around occurrences of its anchor, the longest mandatory phrase, so most texts need only
a few substring searches. Scanning is a projection and requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from kinrate.llm.batches import map_texts, with_fields
from kinrate.llm.license_templates import MENTIONS, TEMPLATES

MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
ANY_WORD = b""
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)
MENTION_SCORE = 0.5
MATCHES_SCHEMA = "array<struct<label: string, start: long, end: long>>"


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split text into tokens of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(NORMALIZATION_TABLE).split()


class WordAutomaton:
    """A template NFA with word and epsilon transitions. All transitions lead forward, from 0 to the last state."""

    def __init__(self, template: str) -> None:
        self._moves: list[dict[bytes, list[int]]] = [defaultdict(list)]
        self._skips: list[list[int]] = [[]]
        self.anchor: list[bytes] = []
        optional_starts = []
        for index, part in enumerate(MARKUP.split(template)):
            if index % 2 == 0:
                words = tokenize_license_text(part.encode())
                self._add_chain(self._last, words)
                self.anchor = (
                    self.anchor if optional_starts else max(self.anchor, words, key=len)
                )
            elif part == "beginOptional":
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif part.startswith("var;"):
                self._add_replaceable(
                    dict(setting.split("=", 1) for setting in part.split(";")[1:])
                )
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_starts or not self.anchor:
            raise ValueError(
                "a template must close its optional regions and have mandatory wording"
            )
        self._closures: list[set[int]] = [{state} for state in range(self._last + 1)]
        for state in reversed(range(self._last)):
            self._closures[state].update(
                *(self._closures[target] for target in self._skips[state])
            )

    def matches(
        self, words: Sequence[bytes], anchor_positions: Iterator[int]
    ) -> list[tuple[int, int]]:
        """Return the (start, end) spans of ``words`` that match the template, merging overlaps.

        ``anchor_positions`` are the word offsets of the anchor phrase in ascending order. The length of a
        match is bounded by the number of states.
        """
        spans: list[tuple[int, int]] = []
        earliest_start: dict[int, int] = {}
        cursor = 0
        for anchor_pos in anchor_positions:
            if anchor_pos - self._last > cursor:
                cursor = anchor_pos - self._last
                earliest_start = {}
            for pos in range(
                cursor, cursor := min(anchor_pos + self._last, len(words))
            ):
                earliest_start = self._advance(
                    dict.fromkeys(self._closures[0], pos) | earliest_start, words[pos]
                )
                if (start := earliest_start.get(self._last)) is not None:
                    while spans and spans[-1][1] > start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, pos + 1))
        return spans

    def _advance(self, earliest_start: dict[int, int], word: bytes) -> dict[int, int]:
        reached: dict[int, int] = {}
        for state, start in earliest_start.items():
            transitions = self._moves[state]
            for target in (*transitions.get(word, ()), *transitions.get(ANY_WORD, ())):
                for next_state in self._closures[target]:
                    reached[next_state] = min(start, reached.get(next_state, start))
        return reached

    @property
    def _last(self) -> int:
        return len(self._moves) - 1

    def _add_state(self) -> int:
        self._moves.append(defaultdict(list))
        self._skips.append([])
        return self._last

    def _add_chain(self, state: int, words: Sequence[bytes]) -> list[int]:
        states = [state]
        for word in words:
            states.append(self._add_state())
            self._moves[states[-2]][word].append(states[-1])
        return states

    def _join(self, states: Sequence[int]) -> None:
        join_state = self._add_state()
        for state in states:
            self._skips[state].append(join_state)

    def _add_replaceable(self, settings: Mapping[str, str]) -> None:
        entry_state = self._last
        if "oneOf" in settings:
            alternatives = [
                tokenize_license_text(phrase.encode())
                for phrase in settings["oneOf"].split("|")
            ]
            self._join(
                [self._add_chain(entry_state, words)[-1] for words in alternatives]
            )
        else:
            min_words, max_words = map(int, settings.get("words", "0-20").split("-"))
            self._join(self._add_chain(entry_state, [ANY_WORD] * max_words)[min_words:])


class LicenseScanner:
    """Scans text for ``templates`` (pairs of label and markup) and ``mentions`` (a phrase-to-label mapping)."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        mentions: Mapping[str, str] = MENTIONS,
    ):
        self._mentions = [
            (label, _join_and_pad(tokenize_license_text(phrase.encode())))
            for phrase, label in mentions.items()
        ]
        self._by_anchor: dict[bytes, list[tuple[str, WordAutomaton]]] = defaultdict(
            list
        )
        for label, template in templates:
            automaton = WordAutomaton(template)
            self._by_anchor[_join_and_pad(automaton.anchor)].append((label, automaton))

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple], float]:
        words = tokenize_license_text(text)
        padded_text = _join_and_pad(words)
        mentions = [
            (label, start, start + phrase.count(b" ") - 1)
            for label, phrase in self._mentions
            if phrase in padded_text
            for start in _find_phrase_positions(padded_text, phrase)
        ]
        licenses = [
            (label, start, end)
            for anchor, automata in self._by_anchor.items()
            if anchor in padded_text
            for label, automaton in automata
            for start, end in automaton.matches(
                words, _find_phrase_positions(padded_text, anchor)
            )
        ]
        score = 1.0 if licenses else MENTION_SCORE if mentions else 0.0
        return (
            len(words),
            sorted(mentions, key=_match_sort_key),
            sorted(licenses, key=_match_sort_key),
            score,
        )


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``licenses`` and ``score`` columns.

    ``licenses`` holds template matches and ``mentions`` holds every reference to a license family by name.
    Each entry has a ``label`` and zero-based word offsets ``start`` and ``end`` (exclusive), and entries are
    sorted by position. The score is 1 for a template match, 0.5 for mentions only, and 0 otherwise.

    Each row is scanned independently and in full, and null text is treated as empty. Existing columns with
    these names are replaced and all others pass through. Empty input produces empty output.
    """
    schema = f"n_words long, mentions {MATCHES_SCHEMA}, licenses {MATCHES_SCHEMA}, score double"
    return with_fields(docs, map_texts((scanner or LicenseScanner()).scan, schema))


def _join_and_pad(words: Sequence[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _find_phrase_positions(padded_text: bytes, phrase: bytes) -> Iterator[int]:
    """Yield the word offset of each occurrence of ``phrase``. Both inputs must come from ``_join_and_pad``."""
    prev_offset = word_index = 0
    offset = padded_text.find(phrase)
    while offset >= 0:
        word_index += padded_text.count(b" ", prev_offset, offset)
        yield word_index
        prev_offset = offset
        offset = padded_text.find(phrase, offset + 1)


def _match_sort_key(find: tuple[str, int, int]) -> tuple[int, int, str]:
    label, start, end = find
    return start, end, label
