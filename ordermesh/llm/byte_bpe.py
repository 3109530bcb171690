"""Byte-level BPE encoding and decoding over Arrow batches.

Byte-level BPE writes every byte as one printable character, so any text has ids and any
id sequence has bytes. Texts are encoded with the tokenizers library. A blank that follows
a non-blank always starts a new piece of the split pattern, so the ids of a text are the ids
of its blank-separated words in order; each distinct word therefore goes through the library
once per task, and the rest is array look-up. Results equal those of encoding whole texts.

Ids travel as binary columns of little-endian unsigned 32-bit integers: Spark's own hash
functions apply to them, and they take no boxing.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices

#: Unicode white space, as the split pattern's \s has it.
BLANKS = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: A space after another blank does not start a piece: such texts are cut at runs of blanks.
BLANK_RUN = re.compile(f"[{BLANKS}] ")
PIECES = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a Python worker remembers, and their ids at most. When there are more, those
#: seen once are forgotten first; words of more than LONG ids are not kept.
MEMO_WORDS, IDS_PER_WORD, LONG = 400_000, 10, 64


@lru_cache(1)
def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def library_json(path: str) -> str:
    """The tokenizers library's JSON for a vocabulary file: ``.json`` as is, ``.tiktoken`` converted.

    A rank file lists tokens by merge priority. Every way to put a token together from two
    others is a merge of that token's priority, and a piece that is a token is taken whole.
    """
    with open(path, "rb") as f:
        data = f.read()
    if not path.endswith(".tiktoken"):
        return data.decode()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    shown = byte_characters()
    text = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [[text[a], text[b]] for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
    return json.dumps({
        "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        "model": {"type": "BPE", "ignore_merges": True, "vocab": {text[t]: r for t, r in ranks.items()}, "merges": merges},
    })


def load_tokenizer(source: str):
    """The library's tokenizer; strings of special tokens in a text are ordinary text to it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    return tokenizer


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Words(dict):
    """Numbers words in order of appearance."""

    def __init__(self, words: Iterable[str] = ()):
        super().__init__((w, i) for i, w in enumerate(words))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


def _key(piece: str) -> str:
    """A piece with one leading space goes by what follows it; a space marks every other piece."""
    return piece[1:] if piece[0] == " " and piece[1:2] != " " else " " + piece


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words that are seen again."""

    def __init__(self, source: str, memo_words: int = MEMO_WORDS):
        self.tokenizer, self.memo_words = load_tokenizer(source), memo_words
        self.bytes = ByteDecoder(source).lengths
        self.words = _Words()
        self.starts, self.lengths, self.seen = (np.zeros(0, np.int64) for _ in range(3))
        self.pool = np.zeros(0, np.uint32)

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array and each word's number of ids.

        Words that begin with a space and end in no blank go through the library as one text;
        the bytes that ids stand for show where each word ends.
        """
        lengths = np.zeros(len(words), np.int64)
        alone = [i for i, w in enumerate(words) if w[0] != " " or w[-1] in BLANKS]
        apart = set(alone)
        joined = [w for i, w in enumerate(words) if i not in apart] if apart else words
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, np.uint32)
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in joined), np.int64, len(joined)))
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), word_ends) + 1
        together = np.ones(len(words), bool)
        together[alone] = False
        lengths[together] = np.diff(ends, prepend=0)
        if not alone:
            return ids, lengths
        single = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
        lengths[alone] = [len(x) for x in single]
        out = np.empty(int(lengths.sum()), np.uint32)
        starts = np.cumsum(lengths) - lengths
        out[spread(starts[together], lengths[together])] = ids
        out[spread(starts[alone], lengths[alone])] = list(chain.from_iterable(single))
        return out, lengths

    def _forget(self) -> None:
        """Keep up to half the words that may be remembered, those seen most often."""
        seen = np.where(self.lengths > LONG, 0, self.seen)
        half = self.memo_words // 2
        least = max(2, int(np.partition(seen, -half)[-half]) + 1 if half and len(seen) > half else 2)
        kept = seen >= least
        self.words = _Words(compress(self.words, kept.tolist()))
        self.pool = self.pool[spread(self.starts[kept], self.lengths[kept])]
        self.lengths, self.seen = self.lengths[kept], self.seen[kept] // 2 + 1
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text (null: none)."""
        pieces = []
        for text in texts:
            if not text:
                pieces.append(())
            elif BLANK_RUN.search(text):
                pieces.append([_key(p) for p in PIECES.findall(text)])
            else:
                words = text.split(" ")
                if words[0]:
                    words[0] = " " + words[0]
                else:
                    del words[0]
                pieces.append(words)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.fromiter(map(self.words.__getitem__, chain.from_iterable(pieces)), np.int64, int(counts.sum()))
        if self.words.new:
            found, each = self._ids_of([w[1:] if w[:1] == " " else " " + w for w in self.words.new])
            self.starts = np.concatenate((self.starts, len(self.pool) + np.cumsum(each) - each))
            self.lengths, self.pool = np.concatenate((self.lengths, each)), np.concatenate((self.pool, found))
            self.seen = np.concatenate((self.seen, np.zeros(len(each), np.int64)))
            self.words.new = []
        self.seen += np.bincount(codes, minlength=len(self.seen))
        lengths = self.lengths[codes]
        ids = self.pool[spread(self.starts[codes], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        if len(self.words) > self.memo_words or len(self.pool) > self.memo_words * IDS_PER_WORD:
            self._forget()
        return ids, np.diff(ends)


@lru_cache(1)
def word_encoder(source: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(source)


class ByteDecoder:
    """Turns ids back into bytes through the reversed byte table."""

    def __init__(self, source: str):
        vocab = json.loads(source)
        back = {c: b for b, c in enumerate(byte_characters())}
        tokens = {i: t for t, i in vocab["model"]["vocab"].items()}
        special = {t["id"]: t["content"] for t in vocab.get("added_tokens") or []}
        table = [b""] * (max([*tokens, *special]) + 1)
        for i, token in tokens.items():
            table[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        for i, token in special.items():
            table[i] = token.encode()
        self.lengths = np.fromiter(map(len, table), np.int64, len(table))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(table), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.pool[spread(self.starts[ids], self.lengths[ids])].tobytes()

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each id's bytes end in the decoded bytes."""
        return np.cumsum(self.lengths[ids])


def binary_rows(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary value of little-endian unsigned 32-bit ids for each text."""
    offsets = np.concatenate(([0], np.cumsum(counts))) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]).cast(pa.binary())


def encode_texts(df: DataFrame, source: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: ``doc_id``) and ``ids``, the encoded text, for every row.

    ``source`` comes from ``library_json``. A null or empty text has no ids; repeated rows and
    null ids are kept as they are, and other columns of ``df`` are not read.
    """
    keep = ["doc_id"] if keep is None else keep
    rows = df.select(*(F.col(c) for c in keep), F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "ids binary"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(source)
        for part, texts in text_slices(batches, "_text"):
            ids = binary_rows(*encoder.encode(texts))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*keep, "ids"])

    return rows.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, source: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``decoded``, the bytes that the binary column ``ids`` stands for (null: none).

    Bytes are exact even where a token ends inside a character; ``text_chunks`` turns a stream
    of tokens into readable text.
    """
    rows = df.select(*keep, "ids")
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "decoded binary"])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = ByteDecoder(source)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [decoder.decode(np.frombuffer(x, "<u4")) if x else b"" for x in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.binary())], [*keep, "decoded"])

    return rows.mapInArrow(decode, schema)


def text_chunks(decoder: ByteDecoder, ids: Iterable[int]) -> Iterator[str]:
    """The text each id adds; a character split over tokens appears with the token that ends it."""
    import codecs

    stream = codecs.getincrementaldecoder("utf-8")("replace")
    for i in ids:
        yield stream.decode(decoder.decode(np.array([i])))
    yield stream.decode(b"", True)


def character_offsets(decoder: ByteDecoder, text: str, ids: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each id in code points; tokens that share a character both cover it."""
    lead = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(lead) - 1
    ends = decoder.byte_ends(ids)
    starts = np.concatenate(([0], ends[:-1]))
    return [(int(character[a]), int(character[b - 1]) + 1) for a, b in zip(starts, ends, strict=True)]
