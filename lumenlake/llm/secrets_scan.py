"""Secret scan by grammar inference.

Plain patterns find credentials that are labelled by their context or prefix.
Those become examples: a prefix tree of each kind is turned into a
probabilistic automaton by merging the states whose continuations are
statistically compatible. Every other string that could be a credential is
then scored by how likely the automata are to write it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import text_sample

KINDS = ("assign", "access", "hex")
INFERRED = "format"
ORDER = (*KINDS, INFERRED)

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

# Quick tests of a whole column: a text without such a stretch holds no match.
_MAY_ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_MAY_CANDIDATE = r"[A-Za-z+/_=-][0-9]|[0-9][A-Za-z+/_=-]"

# Example credentials per kind that an automaton is learned from.
EXAMPLES = 400

# Two states are compatible if their frequencies differ no more than chance would allow at this level.
SIGNIFICANCE = 0.05

# A candidate must be likelier than this share of the examples are to their own automaton.
LEAST_RANK = 0.02

# The probability of a letter or end that an automaton has never seen in a state.
UNSEEN = 1e-4

SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


class Automaton:
    """A probabilistic automaton learned from example strings."""

    def __init__(self, examples: Sequence[str]):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]
        for example in examples:
            state = 0
            for letter in example:
                if letter not in self.next[state]:
                    self.next[state][letter] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                    self.ends.append(0)
                self.seen[state][letter] = self.seen[state].get(letter, 0) + 1
                state = self.next[state][letter]
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(self.score(example) for example in examples)
        self.threshold = scores[int(LEAST_RANK * len(scores))] if scores else math.inf

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(self.seen[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            allowed = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if allowed >= 1:
                continue  # too few examples to tell the states apart, and fewer still after them
            if abs(self.ends[a] / n - self.ends[b] / m) > allowed:
                return False
            for letter in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(letter, 0) / n - self.seen[b].get(letter, 0) / m) > allowed:
                    return False
                if letter in self.next[a] and letter in self.next[b]:
                    pairs.append((self.next[a][letter], self.next[b][letter]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and of all that follows it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ends[into] += self.ends[state]
            for letter, count in self.seen[state].items():
                self.seen[into][letter] = self.seen[into].get(letter, 0) + count
                if letter in self.next[into]:
                    pairs.append((self.next[into][letter], self.next[state][letter]))
                else:
                    self.next[into][letter] = self.next[state][letter]

    def _merge_states(self) -> None:
        kept, position = [0], 0
        while position < len(kept):
            state = kept[position]
            position += 1
            for letter in sorted(self.next[state]):
                reached = self.next[state][letter]
                if reached in kept:
                    continue
                same = next((other for other in kept if self._compatible(other, reached)), None)
                if same is None:
                    kept.append(reached)
                else:
                    self.next[state][letter] = same
                    self._fold(same, reached)
                    position = min(position, kept.index(same))  # it may lead to new states now

    def score(self, text: str) -> float:
        """Mean log likelihood per letter, the end included."""
        state, total = 0, 0.0
        for letter in text:
            count = self.seen[state].get(letter, 0)
            total += math.log(count / self._total(state) if count else UNSEEN)
            state = self.next[state].get(letter, 0)
        total += math.log(self.ends[state] / self._total(state) if self.ends[state] else UNSEEN)
        return total / (len(text) + 1)


def _credentials(text: str) -> list[tuple[str, int, int, str]]:
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]


def _candidates(text: str, known: list[tuple[str, int, int, str]], shortest: int) -> list[tuple[str, int, int, str]]:
    """Strings with both digits and letters, at least as long as ``shortest``, that no known span overlaps."""
    found = []
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start >= shortest and _LETTER.search(match[0]) and _DIGIT.search(match[0]):
            if not any(start < b and a < end for _, a, b, _ in known):
                found.append((INFERRED, start, end, match[0]))
    return found


def _scanner(automata: list[Automaton], shortest: int) -> Callable[[Column], Column]:
    """A column function from text to its secrets; without automata, to those that the patterns find."""

    def fits(value: str) -> bool:
        return any(automaton.score(value) >= automaton.threshold for automaton in automata)

    def scan(texts: pa.Array) -> pa.Array:
        wanted = pc.match_substring_regex(texts, _MAY_ASSIGN)
        for pattern in (_ACCESS.pattern, _HEX.pattern, *([_MAY_CANDIDATE] if automata else [])):
            wanted = pc.or_(wanted, pc.match_substring_regex(texts, pattern))
        rows = []
        for value, look in zip(texts, pc.fill_null(wanted, False).to_pylist()):
            found = _credentials(value.as_py()) if look else []
            if look and automata:
                found += [span for span in _candidates(value.as_py(), found, shortest) if fits(span[3])]
            found.sort(key=lambda span: (span[1], ORDER.index(span[0])))
            rows.append([dict(zip(SPAN.fieldNames(), span)) for span in found])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
        return pa.array(rows, pa.list_(kind))

    return F.arrow_udf(scan, returnType=T.ArrayType(SPAN))


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``secrets``, an array of kind, start, end and value.

    Positions count code points, the end is exclusive, and spans are in order
    of start, then of KINDS with INFERRED last. A null or empty text has none.
    Without any labelled credential there is nothing to learn from, and only
    the patterns count.
    """
    labelled = docs.select(F.explode(_scanner([], 0)(F.col(text))).alias("span")).select("span.kind", "span.value")
    by_kind: dict[str, list[str]] = {}
    for kind, value in sorted(text_sample(labelled, "value", ["kind"], EXAMPLES).collect()):
        by_kind.setdefault(kind, []).append(value)
    automata = [Automaton(values) for _, values in sorted(by_kind.items())]
    shortest = min((len(value) for values in by_kind.values() for value in values), default=0)
    return docs.select(F.col(doc_id).alias("doc_id"), _scanner(automata, shortest)(F.col(text)).alias("secrets"))
