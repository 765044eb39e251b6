"""Credentials in documents: known patterns, and formats learnt from what these patterns find.

Patterns find a credential by the word before it (``password = ...``), by the
prefix of cloud access keys, or as a long hexadecimal number.  What they find
labels examples of real credentials.  For each kind a probabilistic automaton is
inferred from the examples: they form a prefix tree with counts, and states whose
continuations are statistically alike are merged.  A further automaton describes
ordinary long words.  Every other long word of every document is then scored,
and one that fits a credential format far better than an ordinary word is
reported too.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of credentials that patterns find, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
#: Kind of the spans found by a learnt format alone.
BY_FORMAT = "format"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_SHORTEST_VALUE = 12
#: Long words: access keys and hexadecimal numbers lie inside them, and the others may be credentials too.
_LONG_WORD = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_SYMBOLS = 68  # the characters of a long word, and the end
_PLAIN = "plain"


def pattern_spans(text: str) -> tuple[list[tuple[int, int, str, int]], list[re.Match]]:
    """Matches of the known patterns, and the long words that overlap none of them.

    A match is (start, end, kind, start of the credential itself); they are
    sorted by start and then kind.  Matches of one kind never overlap.  An
    assignment whose value is too short is dropped after the search, so it still
    hides matches inside itself.
    """
    found, words = [], list(_LONG_WORD.finditer(text))
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        matches = _ASSIGN.finditer(text)
        found += [(m.start(), m.end(), 0, m.start(2)) for m in matches if m.end(2) - m.start(2) >= _SHORTEST_VALUE]
    assigned = len(found)
    for word in words:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(m.start(), m.end(), kind, m.start()) for m in pattern.finditer(text, *word.span())]
    inside = {bisect_right(words, start, key=re.Match.start) - 1 for start, *_ in found[assigned:]}
    # An assigned value reaches into at most the long words between its start and end.
    for start, end, *_ in found[:assigned]:
        inside.update(range(bisect_right(words, start, key=re.Match.end), bisect_left(words, end, key=re.Match.start)))
    found.sort(key=lambda x: (x[0], x[2]))
    spans = [(start, end, KINDS[kind], value) for start, end, kind, value in found]
    return spans, [word for i, word in enumerate(words) if i not in inside]


# --------------------------------------------------------------------------- formats


@dataclass
class Format:
    """A deterministic automaton with counts; state 0 is the start.

    ``moves[s]`` maps a character to the next state, ``counts[s]`` to how often
    it was taken.  ``ends[s]`` counts the examples that end in the state and
    ``totals[s]`` all that reach it.
    """

    moves: list[dict[str, int]]
    counts: list[dict[str, int]]
    ends: list[int]
    totals: list[int]

    def log_likelihood(self, word: str) -> float:
        """Log probability of ``word``; characters never seen in a state get a small one and lead to the start."""
        state, total = 0, 0.0
        for char in word:
            total += math.log((self.counts[state].get(char, 0) + 0.1) / (self.totals[state] + 0.1 * _SYMBOLS))
            state = self.moves[state].get(char, 0)
        return total + math.log((self.ends[state] + 0.1) / (self.totals[state] + 0.1 * _SYMBOLS))


def _prefix_tree(words: Iterable[str]) -> Format:
    tree = Format([{}], [{}], [0], [0])
    for word in words:
        state = 0
        tree.totals[0] += 1
        for char in word:
            if char not in tree.moves[state]:
                tree.moves[state][char] = len(tree.moves)
                tree.moves.append({}), tree.counts.append({}), tree.ends.append(0), tree.totals.append(0)
            tree.counts[state][char] = tree.counts[state].get(char, 0) + 1
            state = tree.moves[state][char]
            tree.totals[state] += 1
        tree.ends[state] += 1
    return tree


def _alike(tree: Format, one: int, other: int, width: float) -> bool:
    """Whether the continuations of two states differ by no more than chance (Hoeffding's bound), all the way down."""
    pairs = [(one, other)]
    while pairs:
        a, b = pairs.pop()
        bound = width * (tree.totals[a] ** -0.5 + tree.totals[b] ** -0.5)
        if abs(tree.ends[a] / tree.totals[a] - tree.ends[b] / tree.totals[b]) > bound:
            return False
        for char in tree.counts[a].keys() | tree.counts[b].keys():
            shares = tree.counts[a].get(char, 0) / tree.totals[a] - tree.counts[b].get(char, 0) / tree.totals[b]
            if abs(shares) > bound:
                return False
            if char in tree.moves[a] and char in tree.moves[b]:
                pairs.append((tree.moves[a][char], tree.moves[b][char]))
    return True


def _fold(tree: Format, into: int, state: int) -> None:
    """Add the subtree of ``state`` to the automaton from ``into`` on."""
    pairs = [(into, state)]
    while pairs:
        a, b = pairs.pop()
        tree.totals[a] += tree.totals[b]
        tree.ends[a] += tree.ends[b]
        for char, count in tree.counts[b].items():
            tree.counts[a][char] = tree.counts[a].get(char, 0) + count
            if char in tree.moves[a]:
                pairs.append((tree.moves[a][char], tree.moves[b][char]))
            else:
                tree.moves[a][char] = tree.moves[b][char]


def infer_format(words: Iterable[str], alpha: float = 0.05) -> Format:
    """Infer the automaton of ``words`` by merging prefix-tree states that are alike at significance ``alpha``.

    Settled states are kept.  The states one step beyond them are taken breadth
    first: each is merged with the first settled state like it, or settles itself.
    """
    tree, width = _prefix_tree(words), math.sqrt(0.5 * math.log(2 / alpha))
    settled, known = [0], {0}
    position = 0
    while position < len(settled):
        state = settled[position]
        for char in sorted(tree.moves[state]):
            new = tree.moves[state][char]
            if new in known:
                continue
            like = next((s for s in settled if _alike(tree, s, new, width)), None)
            if like is None:
                settled.append(new)
                known.add(new)
            else:
                tree.moves[state][char] = like
                _fold(tree, like, new)
        # A merge may have given a settled state new successors: look at all of them again.
        open_before = [i for i, s in enumerate(settled[: position + 1]) if any(t not in known for t in tree.moves[s].values())]
        position = open_before[0] if open_before else position + 1
    number = {state: i for i, state in enumerate(settled)}
    return Format(
        [{c: number[t] for c, t in tree.moves[s].items()} for s in settled],
        [tree.counts[s] for s in settled],
        [tree.ends[s] for s in settled],
        [tree.totals[s] for s in settled],
    )


# --------------------------------------------------------------------------- over a corpus


def labelled_words(docs: DataFrame, longest: int = 256) -> DataFrame:
    """Distinct credentials that the patterns find, by kind, and all other long words as ``plain``.

    Words of more than ``longest`` characters are no examples.  Columns ``kind`` and ``word``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                spans, others = pattern_spans(text)
                found = {(kind, text[value:end]) for _, end, kind, value in spans if end - value <= longest}
                found |= {(_PLAIN, w[0]) for w in others if w.end() - w.start() <= longest}
                if found:
                    yield pa.RecordBatch.from_pylist([{"kind": k, "word": w} for k, w in found])

    return docs.select(F.col("text").cast("string")).mapInArrow(find, "kind string, word string").distinct()


def learn_formats(examples: DataFrame, most: int = 2000) -> dict[str, Format]:
    """One automaton for each kind of :func:`labelled_words`.

    Learnt from at most ``most`` distinct words of each kind, those with the
    smallest hashes, so the driver holds a few thousand short words at any
    corpus size.  A kind without examples has no automaton.
    """
    formats = {}
    for kind in (*KINDS, _PLAIN):
        order = F.xxhash64("word"), F.col("word")
        words = [r.word for r in examples.where(F.col("kind") == kind).orderBy(*order).limit(most).collect()]
        if words:
            formats[kind] = infer_format(words)
    return formats


def find_secrets(docs: DataFrame, formats: dict[str, Format], margin: float = 12.0) -> DataFrame:
    """All credentials of every document of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Returns ``doc_id`` and ``spans``, an array of (kind, start, end) in
    characters with exclusive ends, sorted by start and kind.  Words that only a
    learnt format tells apart have the kind ``format``: under one of the
    credential formats they are e^``margin`` times as likely as under that of
    ordinary words.  Null and empty texts have no spans; repeated rows are
    reported each time.
    """
    credentials = [f for kind, f in formats.items() if kind != _PLAIN]
    plain = formats.get(_PLAIN) or Format([{}], [{}], [0], [0])
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def fits(word: str) -> bool:
        usual = plain.log_likelihood(word)
        return any(f.log_likelihood(word) - usual > margin for f in credentials)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {kind: i for i, kind in enumerate((*KINDS, BY_FORMAT))}
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known, others = pattern_spans(text)
                spans = [(start, order[kind], end, kind) for start, end, kind, _ in known]
                spans += [(w.start(), order[BY_FORMAT], w.end(), BY_FORMAT) for w in others if fits(w[0])]
                rows.append([{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(fields))], ["doc_id", "spans"])

    kind_of_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind_of_id}, spans array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, schema)
