"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers cut the same bytes. Where they cut at the same place, a group of tokens ends on both
sides; within a group, tokens that overlap are linked. How many documents of the whole corpus link two
ids tells which id of the other vocabulary an id usually stands for.

**Lockstep merging.** Finding links is a merge of two sorted lists of token ends. All documents of a
slice are merged at once: one state vector holds a pointer into each side for every document, and each
step links what the pointers name, notes common cuts, and moves on the side that ends first. Finished
documents leave the vector. Long documents enter it in several stretches, so a slice takes about as
many steps whatever its texts are.

**Counting.** Links are gathered in chunks of documents. A chunk carries the distinct pairs it holds
once, with the documents that hold them, and gets back their counts over the corpus. No table of all
pairs is ever sent to the tasks.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postroom.llm.token_counts import batches_by_bytes
from postroom.workspace import new_folder, saved

#: Tokens of the first side in a stretch that is merged as one.
STRETCH_TOKENS = 64
#: Characters of texts that are merged together, and those behind one chunk of links.
SLICE_CHARS, CHUNK_CHARS = 1 << 20, 16 << 20
#: White space in a row beyond which the fast encoder would run out of stack.
LONG_SPACE = 50_000
#: How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""



class Vocabulary:
    """The bytes of every token, and its id in decimal."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.size = tokens, len(tokens)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.digits = np.array([str(i) for i in range(self.size)], f"S{len(str(self.size)) + 1}").view(np.uint8).reshape(self.size, -1)
        self.width = np.count_nonzero(self.digits, axis=1)

    def holds(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens, joined, are the text."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


def byte_level_vocabulary(tokenizer) -> Vocabulary:
    """The tokens of a byte-level tokenizer, whose entries write each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for entry, number in tokenizer.get_vocab().items():
        tokens[number] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode()
    return Vocabulary(tokens)


def piece_vocabulary(model) -> Vocabulary:
    """The pieces of a SentencePiece model: a mark stands for a space, and single bytes are in hex."""
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return Vocabulary([bytes([int(p[3:5], 16)]) if is_byte else p.replace("\u2581", " ").encode() for p, is_byte in pieces])


def merged(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and common cuts of documents that lie end to end in both lists of token ends.

    ``first`` and ``last`` bound each document's tokens on side A. Returned are the linked tokens of
    both sides, and for each side whether a token ends a group."""
    stretches = -(-(last - first) // STRETCH_TOKENS)
    number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    a = np.repeat(first, stretches) + number * STRETCH_TOKENS
    stop = np.minimum(a + STRETCH_TOKENS, np.repeat(last, stretches))
    b = np.searchsorted(ends_b, np.where(a, ends_a[a - 1], 0), "right")
    cuts_a, cuts_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    linked_a, linked_b = [a[:0]], [b[:0]]
    while len(a):
        linked_a.append(a)
        linked_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        common = end_a == end_b
        cuts_a[a[common]] = cuts_b[b[common]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(linked_a), np.concatenate(linked_b), cuts_a, cuts_b


def _group_texts(sides: list[tuple[Vocabulary, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all documents as text, ``a1,a2|b1;a3|b2,b3;``, and where each of A's tokens begins."""
    (_, ids_a, cuts_a), (_, ids_b, cuts_b) = sides
    through = [np.append(0, np.flatnonzero(cuts) + 1) for cuts in (cuts_a, cuts_b)]
    sizes = [np.diff(x) for x in through]
    places = [np.arange(len(ids_a)) + np.repeat(through[1][:-1], sizes[0]), np.arange(len(ids_b)) + np.repeat(through[0][1:], sizes[1])]
    width = max(v.digits.shape[1] for v, _, _ in sides)
    text = np.zeros((len(ids_a) + len(ids_b), width), np.uint8)
    used = np.zeros(len(text), np.int64)
    for place, end, (vocabulary, ids, cuts) in zip(places, b"|;", sides):
        text[place, : vocabulary.digits.shape[1]] = vocabulary.digits[ids]
        text[place, vocabulary.width[ids]] = np.where(cuts, end, ord(","))
        used[place] = vocabulary.width[ids] + 1
    starts = np.append(0, np.cumsum(used))
    return text[text != 0], np.append(starts[places[0]], starts[-1])


class Aligner:
    """Aligns the tokens of two tokenizers, slice by slice, and gathers links in a chunk."""

    def __init__(self, file_a: str, file_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer, self.model = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
        self.tokenizer.encode_special_tokens = True
        self.a, self.b = byte_level_vocabulary(self.tokenizer), piece_vocabulary(self.model)
        # Ids were given in the order of merges, so they serve as ranks for a faster encoder.
        special = set(self.tokenizer.get_added_tokens_decoder())
        ranks = {token: number for number, token in enumerate(self.a.tokens) if number not in special}
        self.encoder = Encoding("side-a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def _ids_a(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.encoder.encode_ordinary(text)

    def _encoded(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        in_a = [np.array(self._ids_a(f" {t}"), np.int64) for t in texts]
        in_b: list[list[np.ndarray]] = [[] for _ in texts]
        for rows, parts in batches_by_bytes(texts):
            for row, ids in zip(rows, self.model.encode(parts, num_threads=1)):
                in_b[row].append(np.array(ids, np.int64))
        return in_a, [np.concatenate(x) for x in in_b]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text ``n_a, n_b, n_groups, n_links`` and the digest of its groups; then the distinct
        links of all: text, pair of ids, and how often it is linked there."""
        numbers, digests = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
        filled = [k for k, t in enumerate(texts) if t]
        in_a, in_b = self._encoded([texts[k] for k in filled])
        whole = []
        for k, x, y in zip(filled, in_a, in_b):
            text = f" {texts[k]}".encode()
            if self.a.holds(x, text) and self.b.holds(y, text):
                whole.append((k, x, y))
        if not whole:
            return numbers, digests, *np.zeros((3, 0), np.int64)
        docs, in_a, in_b = zip(*whole)
        docs, n_a, n_b = np.array(docs), np.array([len(x) for x in in_a]), np.array([len(y) for y in in_b])
        ids_a, ids_b, last = np.concatenate(in_a), np.concatenate(in_b), np.cumsum(n_a)
        linked_a, linked_b, cuts_a, cuts_b = merged(np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b]), last - n_a, last)

        text, starts = _group_texts([(self.a, ids_a, cuts_a), (self.b, ids_b, cuts_b)])
        for k, start, end in zip(docs.tolist(), starts[last - n_a].tolist(), starts[last].tolist()):
            digests[k] = sha256(text[start : end - 1]).hexdigest()
        doc = np.repeat(np.arange(len(docs)), n_a)[linked_a]
        numbers[docs] = np.stack([n_a, n_b, np.add.reduceat(cuts_a, last - n_a, dtype=np.int64), np.bincount(doc, minlength=len(docs))], axis=1)
        pairs = self.a.size * self.b.size
        found, times = np.unique(doc * pairs + ids_a[linked_a] * self.b.size + ids_b[linked_b], return_counts=True)
        return numbers, digests, docs[found // pairs], found % pairs, times


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Stretches of a column of about equal characters, with their first rows."""
    held, size, first = [], 0, 0
    for k, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= SLICE_CHARS:
            yield first, held
            held, size, first = [], 0, k + 1
    if held:
        yield first, held


#: Columns of a chunk, each a list with an entry for every document, distinct pair or link.
OF_DOCUMENTS, OF_PAIRS, OF_LINKS = ("doc_id", "n_a", "n_b", "n_groups", "n_links"), ("pairs", "holders"), ("distinct_links", "places", "times")
CHUNK = ", ".join(
    ["chunk string", *(f"{name} array<long>" for name in OF_DOCUMENTS + OF_PAIRS), *(f"{name} array<int>" for name in OF_LINKS), "groups_sha256 array<string>"]
)
TYPES = [pa.string(), *[pa.list_(pa.int64())] * 7, *[pa.list_(pa.int32())] * 3, pa.list_(pa.string())]


class Chunk:
    """What is known of some documents: their numbers, and their links as places in a list of pairs."""

    def __init__(self):
        self.doc_id, self.numbers, self.digests, self.links, self.size = [], [], [], [], 0

    def add(self, doc_id: list[int | None], numbers: np.ndarray, digests: list[str], doc: np.ndarray, pair: np.ndarray, times: np.ndarray) -> None:
        self.links.append((np.bincount(doc, minlength=len(doc_id)), pair, times))
        self.doc_id += doc_id
        self.numbers.append(numbers)
        self.digests += digests

    def row(self, size_b: int) -> pa.RecordBatch:
        distinct, pair, times = (np.concatenate(x) for x in zip(*self.links))
        pairs, places, holders = np.unique(pair, return_inverse=True, return_counts=True)
        n_a, n_b, n_groups, n_links = np.concatenate(self.numbers).T
        row = [uuid.uuid4().hex, self.doc_id, n_a, n_b, n_groups, n_links, (pairs // size_b << 32) + pairs % size_b, holders, distinct, places, times, self.digests]
        names = ["chunk", *OF_DOCUMENTS, *OF_PAIRS, *OF_LINKS, "groups_sha256"]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, TYPES)], names)


def _pair_counts(chunks: DataFrame) -> DataFrame:
    """For each chunk and ``place`` in its list of pairs the pair's ``count`` over all documents, and whether
    that is the ``best`` of its id on side A."""
    seen = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held")).select(
        "chunk", "place", F.col("held.pairs").alias("pair"), "held.holders"
    )
    counts = seen.groupBy("pair").agg(F.sum("holders").alias("count"))
    # An id of A meets at most as many ids as B's vocabulary has.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("count") == most)
    return seen.join(counts, "pair").select(F.col("chunk").alias("in_chunk"), "place", "count", "best")


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align the tokens of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored) by a
    byte-level tokenizer A, which gets the text behind a space, and a SentencePiece model B, which adds one.

    Returned are per row the tokens ``n_a, n_b``, the groups between common cuts, the links, those
    links whose pair of ids is the one that most documents hold for the id of A (``n_best``, ties
    included), the sum over links of how many documents hold their pair (``count_sum``), and the
    SHA-256 of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Special tokens inside texts are plain text. Texts that are null or empty, or that the tokens of a
    side don't give back byte for byte, have no tokens: zeros and an empty digest. Repeated rows count
    as documents each. An empty table gives an empty result. Both files must be readable at the same
    path on every executor."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = Aligner(file_a, file_b), Chunk()
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for first, texts in _slices(batch["text"]):
                chunk.add(ids[first : first + len(texts)], *aligner.align(texts))
                chunk.size += sum(len(t or "") for t in texts)
                if chunk.size >= CHUNK_CHARS:
                    yield chunk.row(aligner.b.size)
                    chunk = Chunk()
        if chunk.doc_id:
            yield chunk.row(aligner.b.size)

    def summed(chunk: pa.Table, found: pa.Table) -> pa.Table:
        held = {name: chunk[name].combine_chunks()[0].values for name in chunk.schema.names if name != "chunk"}
        places, times = (held[name].to_numpy() for name in ("places", "times"))
        doc = np.repeat(np.arange(len(held["doc_id"])), held["distinct_links"].to_numpy())
        sums = []
        for name in ("best", "count"):
            value, total = np.zeros(len(found), np.int64), np.zeros(len(held["doc_id"]), np.int64)
            value[found["place"].to_numpy()] = found[name].to_numpy()
            np.add.at(total, doc, value[places] * times)
            sums.append(pa.array(total))
        columns = [*(held[name] for name in OF_DOCUMENTS), *sums, held["groups_sha256"]]
        return pa.Table.from_arrays(columns, [*OF_DOCUMENTS, "n_best", "count_sum", "groups_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A chunk is a large row. Writers and readers hold many rows of a file at once, so each gets its own file.
    chunks = saved(rows.mapInArrow(gathered, CHUNK), f"{new_folder(docs.sparkSession, 'aligned')}/chunks", maxRecordsPerFile=1)
    links = chunks.select("chunk", *OF_DOCUMENTS, *OF_LINKS, "groups_sha256")
    # Tasks take one chunk after the other, with its counts.
    return links.groupBy("chunk").cogroup(_pair_counts(chunks).groupBy("in_chunk")).applyInArrow(
        summed, ", ".join(f"{name} long" for name in (*OF_DOCUMENTS, "n_best", "count_sum")) + ", groups_sha256 string"
    )


def aligned_documents(spark, root: str) -> DataFrame:
    """How the tokens of two public tokenizers cover each other in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
