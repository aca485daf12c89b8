"""Segment text with a streaming Viterbi search that emits pieces as it reads the input."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import islice, pairwise
from math import inf

# Transition log-probability (at most 0) from the previous piece (empty at the start) to the next.
ArcScore = Callable[[str, str], float]

# Field indices of a path node. Nodes are mutable lists so that committed history can be detached.
_SCORE, _PIECE, _END, _BEFORE = range(4)
# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_TRANSITIONS = 1 << 19


def unigram_arcs(log_probabilities: Mapping[str, float]) -> ArcScore:
    """Build a unigram arc scorer, which returns a piece's log-probability regardless of context."""
    unknown_score = min(log_probabilities.values()) - _UNKNOWN_PENALTY
    return lambda prev_piece, piece: log_probabilities.get(piece, unknown_score)


def merge_arcs(priorities: Mapping[str, float]) -> ArcScore:
    """Build a BPE arc scorer, which allows a pair only if its concatenation encodes to that pair.

    A sequence of pieces is a text's BPE encoding if and only if this holds for every adjacent pair
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Exactly one path is
    therefore valid, and it matches the result of applying the merges to the whole text.
    """

    def score_arc(prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        boundary = len(prev_piece)
        while len(symbols) > 1:
            ranks = [
                priorities.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -inf:
                break
            merge_index = ranks.index(best_rank) + 1
            if merge_index == boundary:
                return -inf
            boundary -= merge_index < boundary
            symbols[merge_index - 1] += symbols.pop(merge_index)
        return 0.0 if boundary <= 1 and len(symbols) == boundary + 1 else -inf

    return score_arc


class _Memo(dict):
    """A dict that computes and caches missing values on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """An automaton that matches vocabulary pieces while reading text one character at a time.

    Each state represents the longest suffix of the input that is a prefix of some piece. States
    and arc scores are computed lazily and kept in a bounded cache.
    """

    def __init__(self, pieces: Iterable[str], arc_score: ArcScore) -> None:
        self._pieces = set(pieces)
        self._heads = {
            piece[:stop] for piece in self._pieces for stop in range(len(piece) + 1)
        }
        self._longest = max(map(len, self._pieces))
        self._arc_score = arc_score
        self._forget()

    def _forget(self) -> None:
        self._remembered = 0
        self._states = _Memo(lambda prefix: _Memo(partial(self._step, prefix)))
        self._arcs = _Memo(
            lambda piece: (-len(piece), piece, _Memo(partial(self._arc, piece)))
        )

    def _arc(self, piece: str, prev_piece: str) -> float:
        self._remembered += 1
        return self._arc_score(prev_piece, piece)

    def _step(self, prefix: str, character: str) -> tuple[_Memo, int, list[tuple]]:
        """Return the next state, its prefix length, and the arcs that end here, longest first."""
        self._remembered += 1
        suffixes = [(prefix + character)[start:] for start in range(len(prefix) + 2)]
        prefix = next(suffix for suffix in suffixes if suffix in self._heads)
        arcs = [
            self._arcs[suffix]
            for suffix in suffixes
            if suffix in self._pieces or suffix == character
        ]
        return self._states[prefix], len(prefix), arcs

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, breaking ties in favour of the longer last piece.

        A sliding window spanning the longest piece holds the best path to each recent position.
        A path stays active while a piece could still start at its end. Once per window length,
        the active paths are backtracked to their common ancestor, and the pieces up to it are
        yielded and released. Memory therefore scales with the uncommitted suffix, not the text.
        """
        if self._remembered > _MAX_CACHED_TRANSITIONS:
            self._forget()
        window = deque([[0.0, "", 0, None]], maxlen=self._longest + 1)
        state = self._states[""]
        next_commit = self._longest
        for end, character in enumerate(characters, start=1):
            state, prefix_length, arcs = state[character]
            best_score = -inf
            for offset, piece, arc_scores in arcs:
                prev_path = window[offset]
                if (
                    score := prev_path[_SCORE] + arc_scores[prev_path[_PIECE]]
                ) > best_score:
                    best_score = score
                    path = [score, piece, end, prev_path]
                    if not score:
                        break
            window.append(path)
            if end == next_commit:
                ancestor = _find_common_ancestor(
                    islice(reversed(window), prefix_length + 1)
                )
                yield from _commit_path(ancestor)
                # Back off while the paths have not converged, to keep the running time linear.
                next_commit = end + max(self._longest, end - ancestor[_END])
        yield from _commit_path(window[-1])


def _find_common_ancestor(paths: Iterator[list]) -> list:
    """Return the most recent node shared by all paths."""
    ancestor = next(paths)
    for path in paths:
        while path is not ancestor:
            if path[_END] > ancestor[_END]:
                path = path[_BEFORE]
            else:
                ancestor = ancestor[_BEFORE]
    return ancestor


def _commit_path(last_node: list) -> list[str]:
    """Return the uncommitted pieces up to `last_node` and clear its backpointer."""
    pieces, node = [], last_node
    while node[_BEFORE] is not None:
        pieces.append(node[_PIECE])
        node = node[_BEFORE]
    last_node[_BEFORE] = None
    return pieces[::-1]
