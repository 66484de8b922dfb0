"""Personal data in whole texts: fixed patterns, and a skip-chain random field that adds to them.

Patterns find well-formed email and IP addresses, card and phone numbers. Texts repeat such data in
other forms: a number without its prefix, an address cut off. The random field labels every token
that holds a digit or an ``@``. Neighbouring tokens share potentials, and so do distant tokens of one
text with the same letters and digits, or the same long run of digits. Loopy message passing over
these links lets a clear mention decide an unclear one, so that labels agree within a text. All
other tokens cannot be such data. They are fixed as ``outside`` and cut the chain into short pieces.

The field learns from what the patterns find in a sample of the texts. It never removes a pattern's
find.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is outside
#: About so many texts are drawn to learn from.
TRAINING_TEXTS = 3000
PASSES = 8
#: An added span needs this probability in each of its tokens.
SURE = 0.6

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A find ends with a run of digits, so looking only at starts of such runs misses none and keeps
# long numbers cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]\S*")
PLAIN = re.compile(r"[\W_]+")
NO_DIGITS = re.compile(r"[^0-9]+")
SIMILAR_DIGITS = 7


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@``: a search for the part before it would read long
    words again and again."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and LOCAL_PART.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            after = found.end()
            yield start, after
        at = text.find("@", after if found else at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` in code points, by kind and start; kinds count from 1."""
    spans = [(1, *span) for span in _emails(text)]
    spans += [(2, *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for kind, pattern, least, most in ((3, CARD, 16, 19), (4, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = NO_DIGITS.sub("", m[0])
            if least <= len(digits) <= most and (kind == 4 or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _traits(token: str) -> list[float]:
    digits = sum("0" <= c <= "9" for c in token)
    core = token.strip(".,;:!?()\"'")
    letters = sum(c.isalpha() for c in core)
    sizes = [digits == 0, digits == 1, digits == 2, digits == 3, 4 <= digits < 7, 7 <= digits < 10, 10 <= digits < 16, 16 <= digits < 20, digits >= 20]
    signs = [s in core for s in ("@", ".", "-", "=", "_", "/", "$", "%")]
    forms = [token[:1] == "+", token[:1] == "(", core.count(".") == 3 and not letters, letters == 0, letters > 8, letters > 0 and digits > 6 and "@" not in core, "@" in core and "." in core.partition("@")[2]]
    return [1.0, *map(float, sizes + signs + forms)]


TRAITS = len(_traits("1"))


@dataclass
class Graph:
    """The telling tokens of many texts. ``follows`` and ``skips`` are pairs of linked tokens."""

    texts: list[int] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    traits: list[list[float]] = field(default_factory=list)
    follows: list[tuple[int, int]] = field(default_factory=list)
    skips: list[tuple[int, int]] = field(default_factory=list)

    def add(self, number: int, text: str) -> None:
        end, seen = -2, {}
        for m in TELLING.finditer(text):
            start = m.start()
            while start > max(end, 0) and not text[start - 1].isspace():
                start -= 1
            node, token = len(self.spans), text[start : m.end()]
            if start == end + 1:
                self.follows.append((node - 1, node))
            # Each token is linked to the last one like it; links of links reach the others.
            digits = NO_DIGITS.sub("", token)
            alike = {PLAIN.sub("", token).lower(), digits if len(digits) >= SIMILAR_DIGITS else ""}
            self.skips += [(k, node) for k in sorted({seen[x] for x in alike if len(x) > 3 and x in seen})]
            seen.update(dict.fromkeys(alike, node))
            end = m.end()
            self.texts.append(number)
            self.spans.append((start, end))
            self.traits.append(_traits(token))

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(self.traits, float).reshape(-1, TRAITS), *(np.array(x, int).reshape(-1, 2) for x in (self.follows, self.skips))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _sums(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(at, rows[:, k], size) for k in range(rows.shape[1])])


@dataclass
class SkipChain:
    """Log potentials: of traits, of neighbours in reading order, and of alike tokens."""

    local: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def _ends(self, follows: np.ndarray, size: int) -> np.ndarray:
        """What the fixed outside tokens before and after each piece of chain contribute."""
        first, last = np.ones(size), np.ones(size)
        first[follows[:, 1]], last[follows[:, 0]] = 0, 0
        return first[:, None] * self.chain[0] + last[:, None] * self.chain[:, 0]

    def marginals(self, traits: np.ndarray, follows: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """The probability of each label a token, by loopy sum-product message passing. It stops
        when the messages settle; pieces without loops are then exact."""
        size = len(traits)
        own = traits @ self.local + self._ends(follows, size)
        there, back = np.vstack([follows, skips]), np.vstack([follows, skips])[:, ::-1]
        edges = np.vstack([there, back])
        if not len(edges):
            return _softmax(own)
        tables = np.exp(np.stack([self.chain, self.skip, self.chain.T, self.skip.T]))
        kind = np.repeat([0, 1, 2, 3], [len(follows), len(skips)] * 2)
        reverse = np.roll(np.arange(len(edges)), len(there))
        messages = np.zeros((len(edges), LABELS))
        for turn in range(PASSES * 4):
            beliefs = own + _sums(messages, edges[:, 1], size)
            sent = _softmax(beliefs[edges[:, 0]] - messages[reverse])
            new = np.log(np.einsum("el,elk->ek", sent, tables[kind]))
            new -= new.mean(axis=1, keepdims=True)
            change, messages = np.abs(new - messages).max(), new if turn < PASSES else (new + messages) / 2
            if change < 1e-4:
                break
        return _softmax(own + _sums(messages, edges[:, 1], size))


def fit_field(traits: np.ndarray, follows: np.ndarray, skips: np.ndarray, labels: np.ndarray, steps: int = 200) -> SkipChain:
    """Maximise the pseudo-likelihood, each token given the labels of those it is linked to."""
    model = SkipChain(np.zeros((TRAITS, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    size, one = len(labels), np.eye(LABELS)[labels]
    before, after = np.tile(np.eye(LABELS)[0], (2, size, 1))
    before[follows[:, 1]], after[follows[:, 0]] = one[follows[:, 0]], one[follows[:, 1]]
    alike = _sums(one[skips[:, 0]], skips[:, 1], size) + _sums(one[skips[:, 1]], skips[:, 0], size)
    speed = [np.zeros_like(x) for x in (model.local, model.chain, model.skip)]
    for _ in range(steps if size else 0):
        miss = one - _softmax(traits @ model.local + before @ model.chain + after @ model.chain.T + alike @ model.skip)
        skip = alike.T @ miss
        slopes = [traits.T @ miss, before.T @ miss + miss.T @ after, skip + skip.T]
        for weights, slope, total in zip((model.local, model.chain, model.skip), slopes, speed):
            slope = slope / size - 1e-4 * weights
            total += slope**2
            weights += 0.5 * slope / (np.sqrt(total) + 1e-8)
    return model


def _labels(graph: Graph, spans: list[list[tuple[int, int, int]]]) -> np.ndarray:
    """The kind of the pattern's find that each token overlaps most."""
    labels = np.zeros(len(graph.spans), int)
    first = np.searchsorted(graph.texts, np.arange(len(spans) + 1))
    for number, found in enumerate(spans):
        ends = [e for _, e in graph.spans[first[number] : first[number + 1]]]
        for kind, start, end in found:
            node = first[number] + int(np.searchsorted(ends, start, "right"))
            while node < first[number + 1] and graph.spans[node][0] < end:
                labels[node] = labels[node] or kind
                node += 1
    return labels


def _lessons(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """A text with what the patterns find in it. To show what repetition tells, the last word of a
    longer find is mentioned once more behind its text, where it is of the same kind, and once in a
    text of its own, where nothing tells."""
    spans = pattern_spans(text)
    for kind, start, end in list(spans):
        last = text[start:end].split()[-1]
        if len(last) < end - start:
            text += " ... "
            spans.append((kind, len(text), len(text) + len(last)))
            text += last
            yield last, []
    yield text, spans


def learn_field(docs: DataFrame, texts: int = TRAINING_TEXTS) -> SkipChain:
    """Learn from what the patterns find in about ``texts`` drawn texts."""
    docs = docs.where("text IS NOT NULL")
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * texts / max(docs.count(), 1))

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                graph, lessons = Graph(), list(_lessons(text))
                for number, (lesson, _) in enumerate(lessons):
                    graph.add(number, lesson)
                if graph.spans:
                    packed = pickle.dumps((*graph.arrays(), _labels(graph, [spans for _, spans in lessons])))
                    yield pa.RecordBatch.from_pydict({"doc_id": [doc_id], "graph": [packed]})

    rows = drawn.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(graphs, "doc_id long, graph binary")
    parts = [pickle.loads(r.graph) for r in sorted(rows.collect())] or [(*Graph().arrays(), np.zeros(0, int))]
    starts = np.cumsum([0, *(len(p[0]) for p in parts)])
    linked = [np.vstack([p[k] + s for p, s in zip(parts, starts)]) for k in (1, 2)]
    return fit_field(np.vstack([p[0] for p in parts]), *linked, np.concatenate([p[3] for p in parts]))


def _added(graph: Graph, texts: list[str], spans: list[list[tuple[int, int, int]]], model: SkipChain) -> list[list[tuple[int, int, int]]]:
    """Runs of surely labelled tokens that no pattern's find touches."""
    added = [[] for _ in texts]
    if not graph.spans:
        return added
    chances = model.marginals(*graph.arrays())
    labels = np.where(chances.max(axis=1) >= SURE, chances.argmax(axis=1), 0)
    labels[_labels(graph, spans) > 0] = 0
    joined = {b for a, b in graph.follows if labels[a] == labels[b]}
    for node in np.flatnonzero(labels).tolist():
        number, (start, end) = graph.texts[node], graph.spans[node]
        if node in joined:
            added[number][-1] = (*added[number][-1][:2], end)
        else:
            added[number].append((int(labels[node]), start, end))
    return added


def find_personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added`` for every row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The counts and the checksum cover the patterns' finds, ``spans`` also those that the field adds:
    ``kind:start:end`` in code points with the end exclusive, by kind and start, joined by commas. A
    null text counts as empty and has none. Repeated rows are searched each."""

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[k - 1]}:{a}:{b}" for k, a, b in sorted(spans))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, graph = [x or "" for x in batch["text"].to_pylist()], Graph()
            for number, text in enumerate(texts):
                graph.add(number, text)
            base = [pattern_spans(text) for text in texts]
            added = _added(graph, texts, base, model)
            rows = [[sum(s[0] == k + 1 for s in spans) for spans in base] for k in range(len(KINDS))]
            sums = [sha256(written(spans).encode()).hexdigest() for spans in base]
            every = [written(a + b) for a, b in zip(base, added)]
            columns = [*(pa.array(x, pa.int64()) for x in rows), pa.array(sums, pa.string()), pa.array(every, pa.string()), pa.array(map(len, added), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"]
    kinds = ", ".join(f"{n} {'string' if n in ('base_sha256', 'spans') else 'long'}" for n in names)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, kinds)


def document_personal_data(spark, root: str) -> DataFrame:
    """Personal data in all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_personal_data(docs, learn_field(docs))
