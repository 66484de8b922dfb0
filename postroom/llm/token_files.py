"""Token ids in Arrow files of equal-length sequences, for training jobs that map them to memory.

Documents are encoded in ascending ``doc_id`` order and packed end to end, each closed by an end
id. Every part of the order becomes two Arrow files (the random-access form of Arrow's stream
format):

- ``sequences``: batches of a fixed number of rows. A row holds ``tokens``, a fixed-size list of
  unsigned ids (16 bits wide where the vocabulary allows it), and ``mask``, a fixed-size list of
  bits that are false on the padding behind the part's last document.
- ``documents``: ``doc_id, start, n_tokens`` of each document, counted within the part.

Any token range is found by arithmetic and read without a copy. A table of the parts names the
files. Only files that a finished task reported are in it, so leftovers of lost executors are
never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from os.path import join

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postroom.workspace import new_folder, saved

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
#: Text bytes behind one pair of files.
PART_BYTES = 64 << 20
#: Text bytes whose words are looked up together, and the bytes of words remembered in a task.
SLICE_BYTES = 4 << 20
REMEMBERED_BYTES = 32 << 20
#: Words that the tokenizer gets in one call, and those whose ids are put in place at once.
CALL_WORDS, JOINED_WORDS = 1 << 13, 1 << 17
#: A space before anything but a visible character. Elsewhere, a space starts a new word for the
#: tokenizer, and the ids of a text are those of its words.
ODD_SPACE = r" ([\s\pZ\x1c-\x1f\x85]|$)"
#: Words of visible characters, with or without the space before them.
PLAIN_WORD = r"^ ?[^\s\pZ\pC]+$"
#: Letters that every version of Unicode counts as such. Between them and any other character the
#: tokenizer always cuts, and merges nothing across.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: The letters that a word begins with, and the rest of it.
CUT_WORD = rf"^(?P<stem> ?[{LETTERS}]+)(?P<rest>(?:[\x00-@\[-`{{-\x7f](?s:.*))?)$"
STEM = rf"^ ?[{LETTERS}]+$"
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The visible character that stands for each byte in a byte-level vocabulary.
BYTE_SIGNS = dict(zip([*_SHOWN, *sorted({*range(256)} - {*_SHOWN})], [*_SHOWN, *range(256, 324)]))


#: The ids of some words, end to end, and how many each has.
Found = tuple[np.ndarray, np.ndarray]


def _joined(ids: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ids of the words at some places in a row. Those of word ``k`` lie between ``ends[k]`` and ``ends[k + 1]``."""
    parts = [ids[:0]]
    for at in range(0, len(places), JOINED_WORDS):
        part = places[at : at + JOINED_WORDS]
        starts = ends[part]
        sizes = ends[part + 1] - starts
        until = np.cumsum(sizes)
        parts.append(ids[np.repeat(starts - until + sizes, sizes) + np.arange(until[-1])])
    return parts[1] if len(parts) == 2 else np.concatenate(parts)


class WordEncoder:
    """Ids of whole texts by a byte-level tokenizer, which sees each distinct word only once.

    Remembered words are an Arrow column, and their ids lie end to end in one array. Both take a few
    bytes a word, so a task can remember most words of its part."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.line_end = self._ids(["\n"])[0]
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, self.type), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.type) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _stem_ids(self, stems: list[str]) -> Found:
        """The ids of stems, which go straight to the tokenizer's model: there is nothing to cut."""
        signs = "\n".join(stems).encode().decode("latin-1").translate(BYTE_SIGNS).split(chr(BYTE_SIGNS[10]))
        tokenize = self.tokenizer.model.tokenize
        found = [[token.id for token in tokenize(x)] for x in signs]
        return np.fromiter(chain.from_iterable(found), self.type), np.fromiter(map(len, found), np.int64)

    def _plain_ids(self, words: list[str]) -> Found:
        """The ids of plain words, encoded as lines of one text, which is faster than one by one."""
        if len(self.line_end) == 1:
            ids = self._ids(["\n".join([*words, ""])])[0]
            is_end = ids == self.line_end[0]
            ends = np.flatnonzero(is_end)
            if len(ends) == len(words):
                return ids[~is_end], np.diff(ends, prepend=-1) - 1
        return self._odd_ids(words)

    def _odd_ids(self, words: list[str]) -> Found:
        found = self._ids(words)
        return np.concatenate(found), np.array([len(x) for x in found], np.int64)

    def _learnt(self, words: pa.Array) -> Found:
        """The ids of new words. Stems and rests are shared by many words, and each is encoded once."""
        cut = pc.extract_regex(words, CUT_WORD)
        stems, rests = pc.coalesce(pc.struct_field(cut, "stem"), words), pc.fill_null(pc.struct_field(cut, "rest"), "")
        coded = pa.concat_arrays([stems, rests]).dictionary_encode()
        pieces = coded.dictionary
        is_stem = pc.match_substring_regex(pieces, STEM) if self.tokenizer.normalizer is None else pa.repeat(False, len(pieces))
        is_plain = pc.and_not(pc.match_substring_regex(pieces, PLAIN_WORD), pc.match_substring(pieces, "<|"))
        kind = np.where(is_stem, 0, np.where(is_plain, 1, 2))
        order = np.argsort(kind, kind="stable")
        ids, sizes = [np.zeros(0, self.type)], [np.zeros(0, np.int64)]
        for k, encoded in enumerate((self._stem_ids, self._plain_ids, self._odd_ids)):
            own = order[kind[order] == k]
            for at in range(0, len(own), CALL_WORDS):
                found, size = encoded(pieces.take(pa.array(own[at : at + CALL_WORDS])).to_pylist())
                ids.append(found)
                sizes.append(size)
        ends = np.append(0, np.cumsum(np.concatenate(sizes)))
        places = np.empty(len(pieces), np.int64)
        places[order] = np.arange(len(pieces))
        # Each word's stem, then its rest.
        both = places[coded.indices.to_numpy().reshape(2, -1).T]
        return _joined(np.concatenate(ids), ends, both.ravel()), (ends[both + 1] - ends[both]).sum(1)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words is remembered; new ones are learnt."""
        if self.words.nbytes > REMEMBERED_BYTES:
            self._forget()
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.words) + np.arange(len(new))
            learnt = words.take(pa.array(new))
            ids, sizes = self._learnt(learnt)
            self.words, self.ids = pa.concat_arrays([self.words, learnt]), np.concatenate([self.ids, ids])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return places

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text. Null counts as empty."""
        if not len(texts):
            return
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        starts = words.offsets.to_numpy()
        starts = starts - starts[0]
        # All words but a text's first one have a space before them.
        codes = coded.indices.to_numpy().copy()
        firsts = coded.dictionary.take(pa.array(codes[starts[:-1]])).dictionary_encode()
        codes[starts[:-1]] = len(coded.dictionary) + firsts.indices.to_numpy()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        places = self._places(pa.concat_arrays([spaced, firsts.dictionary]))
        odd = pc.match_substring_regex(texts, ODD_SPACE).to_pylist()
        for k, text in enumerate(texts):
            yield self._ids([text.as_py()])[0] if odd[k] else _joined(self.ids, self.ends, places[codes[starts[k] : starts[k + 1]]])


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """Stretches of a text column of about equal bytes."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)), 0
    while at < len(column):
        held = ends[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(ends, held + SLICE_BYTES, "right")))
        yield column.slice(at, until - at)
        at = until


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class SequenceWriter:
    """Packs ids into rows of equal length and writes them in batches of equal size."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.row, self.kind = length, kind
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        full = self.row * BATCH_SEQUENCES
        if self.size >= full:
            ids, at = np.concatenate(self.held), 0
            for at in range(0, len(ids) - full + 1, full):
                self._write(ids[at : at + full], full)
            self.held, self.size = [ids[at + full :]], len(ids) - at - full

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.row) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.zeros(-(-self.size // self.row) * self.row, self.kind)
            ids[: self.size] = np.concatenate(self.held)
            self._write(ids, self.size)
        self.file.close()


class SequenceReader:
    """Random access to the packed ids of one part."""

    def __init__(self, path: str):
        system, name = _file_system(path)
        source = pa.memory_map(name) if isinstance(system, pafs.LocalFileSystem) else system.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.full = len(self.file.get_batch(0)["tokens"].flatten())  # the same in all but the last batch

    def tokens(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Views of the ids from ``start`` to ``stop``, one for each batch they lie in."""
        for k in range(start // self.full, -(-stop // self.full)):
            ids = self.file.get_batch(k)["tokens"].flatten().to_numpy()
            yield ids[max(0, start - k * self.full) : stop - k * self.full]


def write_sequences(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, length: int = SEQUENCE_TOKENS, order: Column | None = None
) -> DataFrame:
    """Write all rows of ``docs`` (``doc_id``, ``text``; other columns are ignored) below
    ``folder`` and return the table of parts: ``part, sequences, documents, n_documents, n_tokens``.

    A null text is written as its end id alone. Rows that share a ``doc_id`` are all written, next
    to each other. ``order`` is another order than that of ``doc_id``. An empty table writes no files. ``folder`` must be new, and on storage that all
    executors share and pyarrow can write to."""
    by = ["doc_id"] if order is None else ["place"]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *([] if order is None else [order.alias("place")]))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    run = uuid.uuid4().hex[:8]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, ids, counts = WordEncoder(tokenizer_file), None, [], []
        task = TaskContext.get()
        stem = join(folder, f"part-{task.partitionId():05d}-{run}-{task.taskAttemptId()}")
        for batch in batches:
            if writer is None and len(batch):
                system, name = _file_system(stem)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                sink = system.open_output_stream(f"{name}.sequences.arrow")
                writer = SequenceWriter(sink, length, encoder.type)
            ids.append(batch["doc_id"].to_numpy())
            for texts in _slices(batch["text"]):
                for tokens in encoder.encode(texts):
                    writer.add(np.append(tokens, encoder.type(end_id)))
                    counts.append(len(tokens) + 1)
        if writer is None:
            return
        writer.close()
        sink.close()
        sizes = np.array(counts, np.int64)
        index = pa.table({"doc_id": np.concatenate(ids), "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
        with system.open_output_stream(f"{name}.documents.arrow") as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index, max_chunksize=1 << 16)
        row = {"part": task.partitionId(), "sequences": f"{stem}.sequences.arrow", "documents": f"{stem}.documents.arrow", "n_documents": len(sizes), "n_tokens": int(sizes.sum())}
        yield pa.RecordBatch.from_pylist([row])

    ordered = docs.repartitionByRange(-(-size // PART_BYTES) or 1, *by).sortWithinPartitions(*by, "text").select("doc_id", "text")
    kinds = "part long, sequences string, documents string, n_documents long, n_tokens long"
    return saved(ordered.mapInArrow(written, kinds), f"{new_folder(docs.sparkSession, 'token-parts')}/parts")


def read_documents(parts: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its files.

    ``start`` counts the ids of all documents before it over all parts. ``ids_crc32`` is the
    checksum of its ids, the end id included, as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            reader = SequenceReader(part["sequences"])
            system, name = _file_system(part["documents"])
            with system.open_input_file(name) as source:
                index = pa.ipc.open_file(source)
                for k in range(index.num_record_batches):
                    rows = index.get_batch(k)
                    sums = []
                    for start, count in zip(rows["start"].to_pylist(), rows["n_tokens"].to_pylist()):
                        check = 0
                        for ids in reader.tokens(start, start + count):
                            check = zlib.crc32(ids.astype("<u4"), check)
                        sums.append(check)
                    starts = pc.add(rows["start"], part["base"])
                    yield pa.RecordBatch.from_arrays([rows["doc_id"], starts, rows["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row a part: few enough to be summed up in order by one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark, docs: DataFrame, tokenizer_file: str, order: Column | None = None) -> DataFrame:
    """Write the documents' ids below the session's work folder and return what the files hold."""
    return read_documents(write_sequences(docs, tokenizer_file, new_folder(spark, "token-files"), order=order))


def document_token_files(spark, root: str) -> DataFrame:
    """All documents as packed sequences of token ids, read back from the files."""
    from os import environ

    docs = spark.read.parquet(f"{root}/documents.parquet")
    return tokenized_documents(spark, docs, join(environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
