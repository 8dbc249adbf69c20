"""Fuzzy-match the terms of a lexicon in text.

The terms form a trie, and a Levenshtein automaton is run over all its paths at once: a state is the
set of trie nodes reachable from the letters read so far, each with its edit distance. States and
transitions are computed lazily and cached in a table (Schulz and Mihov, 2002), after which each
letter costs one lookup, vectorized over all words of a text.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Between two letters, one of these characters is treated as a masked letter.
_MASK_CHARS = "*@$!#"

_UNKNOWN = -1
_BREAK, _MASK, _OTHER_LETTER = 0, 1, 2
_DEAD, _START = 0, 1


@dataclass(frozen=True)
class Term:
    """A lowercase word, or a word prefix if `is_stem`, to match within `max_edits` edits."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


@dataclass(frozen=True)
class Matches:
    """Start offsets of all words in a text, plus each match's span, term index and edit count."""

    word_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


@dataclass
class _TrieNode:
    children: dict[int, int] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0
    takes_any_ending: bool = False


class FuzzyLexicon:
    """Matches each word to the term with the fewest edits, breaking ties by term order."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms = tuple(terms)
        letters = sorted({letter for term in terms for letter in term.text})
        self._letters = {
            letter: _OTHER_LETTER + 1 + i for i, letter in enumerate(letters)
        }
        self._symbols = np.empty(0, np.int16)
        self._trie = [_TrieNode()]
        for index, term in enumerate(terms):
            self._insert(index, term)

        self._states: list[tuple[tuple[int, int], ...]] = []
        self._state_ids: dict[tuple[tuple[int, int], ...], int] = {}
        self._moves = np.full((2, _OTHER_LETTER + 1 + len(letters)), _UNKNOWN, np.int32)
        self._accepted = np.full((2, 2), _UNKNOWN, np.int32)
        self._state_for({})
        self._state_for({0: 0})

    def find(self, text: str) -> Matches:
        """Match the words of `text` case-insensitively. Words are runs of letters and digits."""
        symbols = self._symbols_of(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        )
        in_word = symbols >= _OTHER_LETTER
        in_word[1:-1] |= (symbols[1:-1] == _MASK) & in_word[:-2] & in_word[2:]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]

        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        states = np.full(len(starts), _START)
        positions = starts + 1
        # Past this many letters only stems can match, and further letters do not change the state.
        max_steps = max(
            (len(term.text) + term.max_edits + 1 for term in self.terms), default=0
        )
        for _ in range(max_steps):
            states = self._advance(states, symbols[positions])
            final_states[word_ids] = states
            positions += 1
            active = np.flatnonzero((states != _DEAD) & in_word[positions])
            word_ids = word_ids[active]
            states = states[active]
            positions = positions[active]
        matched = np.flatnonzero(self._accepted[:, 0][final_states] != _UNKNOWN)
        edits, terms = self._accepted[final_states[matched]].T
        return Matches(starts, starts[matched], ends[matched], terms, edits)

    def _insert(self, index: int, term: Term) -> None:
        """Add `term` to the trie. A stem ends with a break edge to a node matching any suffix."""
        node = self._trie[0]
        for symbol in [*map(self._letters.get, term.text), *[_BREAK] * term.is_stem]:
            node.max_edits = max(node.max_edits, term.max_edits)
            if symbol not in node.children:
                node.children[symbol] = len(self._trie)
                self._trie.append(_TrieNode(takes_any_ending=symbol == _BREAK))
            node = self._trie[node.children[symbol]]
        node.max_edits = max(node.max_edits, term.max_edits)
        node.terms.append(index)

    def _symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        if not len(self._symbols):
            self._symbols = np.full(sys.maxunicode + 1, _UNKNOWN, np.int16)
        symbols = self._symbols.take(code_points)
        if len(uncached := np.unique(code_points[symbols == _UNKNOWN])) == 0:
            return symbols
        for character in map(chr, uncached):
            if character.isalnum():
                symbol = self._letters.get(character.lower(), _OTHER_LETTER)
            else:
                symbol = _MASK if character in _MASK_CHARS else _BREAK
            self._symbols[ord(character)] = symbol
        return self._symbols.take(code_points)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        cells = states * self._moves.shape[1] + symbols
        next_states = self._moves.take(cells)
        if len(uncached := np.unique(cells[next_states == _UNKNOWN])) == 0:
            return next_states
        for cell in uncached.tolist():
            state, symbol = divmod(cell, self._moves.shape[1])
            target = self._state_for(self._read(self._states[state], symbol))
            self._moves[state, symbol] = target
        return self._moves.take(cells)

    def _read(self, state: tuple[tuple[int, int], ...], symbol: int) -> dict[int, int]:
        """Return the nodes reached by consuming `symbol` as a match, substitution or insertion."""
        reached: dict[int, int] = {}
        for node_id, edits in state:
            node = self._trie[node_id]
            transitions = [
                (child, edits + (label != symbol))
                for label, child in node.children.items()
            ]
            for target, cost in (
                *transitions,
                (node_id, edits + (not node.takes_any_ending)),
            ):
                if cost <= reached.get(target, self._trie[target].max_edits):
                    reached[target] = cost
        return reached

    def _state_for(self, reached: dict[int, int]) -> int:
        """Return the state id for the closure of `reached` under deletions, adding it if new."""
        stack = list(reached)
        while stack:
            node_id = stack.pop()
            for symbol, child in self._trie[node_id].children.items():
                cost = reached[node_id] + (symbol != _BREAK)
                if cost < reached.get(child, self._trie[child].max_edits + 1):
                    reached[child] = cost
                    stack.append(child)
        state = tuple(sorted(reached.items()))
        if state not in self._state_ids:
            self._add(state)
        return self._state_ids[state]

    def _add(self, state: tuple[tuple[int, int], ...]) -> None:
        index = self._state_ids[state] = len(self._states)
        self._states.append(state)
        if index == len(self._moves):
            self._moves = np.vstack([self._moves, np.full_like(self._moves, _UNKNOWN)])
            self._accepted = np.vstack(
                [self._accepted, np.full_like(self._accepted, _UNKNOWN)]
            )
        candidates = [
            (edits, term)
            for node_id, edits in state
            for term in self._trie[node_id].terms
        ]
        allowed = [
            (edits, term)
            for edits, term in candidates
            if edits <= self.terms[term].max_edits
        ]
        self._accepted[index] = min(allowed, default=_UNKNOWN)
