"""Byte-pair encoding and decoding of texts in batched merge rounds."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, texts

VOCABULARY = "word_bpe_49k.json"
CACHED_PIECES = 50_000

#: White space to str.split() that counts as text here.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself if it is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(x if x in printable else next(others)) for x in range(256)]


@dataclass
class Vocabulary:
    """A word-level byte-pair vocabulary: lower case, white space dropped, word ends marked."""

    tokens: list[str]
    specials: dict[str, int]
    pattern: str
    inner: np.ndarray  # by byte: the id of its symbol within a word
    last: np.ndarray  # by byte: the id of its symbol at a word's end
    pairs: np.ndarray  # sorted keys of the pairs that merge
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        specials = {x["content"]: x["id"] for x in spec["added_tokens"]}
        tokens = [""] * (1 + max(*ids.values(), *specials.values()))
        for token, i in (ids | specials).items():
            tokens[i] = token
        merges = [(ids[a] * len(tokens) + ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])]
        kind = np.uint32 if len(tokens) <= 1 << 16 else np.int64  # holds the key of a pair
        pairs, ranks, merged = np.array(sorted(merges), np.int64).T.astype(kind)
        inner, last = (np.array([ids[x + y] for x in _byte_letters()], kind) for y in ("", end))
        return cls(tokens, specials, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], inner, last, pairs, ranks, merged)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as little-endian unsigned 32-bit integers; no word may be empty.

        The symbols of all words lie in one array. Each round looks up every pair of
        neighbours in the sorted keys and merges the pair of lowest rank in each word,
        wherever it occurs; words without such a pair are done.
        """
        sizes = np.array([len(x) for x in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        done_symbols, done_owners = [], []
        never = len(self.pairs)
        while len(symbols):
            keys = symbols[:-1] * len(self.tokens) + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), never - 1)
            ranks = np.full(len(symbols), never, self.ranks.dtype)
            ranks[:-1] = np.where((self.pairs[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], never)
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(firsts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, firsts)
            finished = np.repeat(lowest == never, counts)
            done_symbols.append(symbols[finished])
            done_owners.append(owner[finished])
            hit = (ranks == np.repeat(lowest, counts)) & ~finished
            places = np.flatnonzero(hit)
            run = np.flatnonzero(np.diff(places, prepend=-2) > 1)  # of the same symbol three times, the first two merge
            places = places[(np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))) % 2 == 0]
            symbols[places] = self.merged[at[places]]
            stay = ~finished
            stay[places + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        owner = np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate(done_symbols)[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes whole texts; keeps the ids of recent pieces between white space."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")") if vocabulary.specials else None
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if self.specials and any(x in text for x in self.vocabulary.specials):
            return [y for i, x in enumerate(self.specials.split(text)) for y in ([f" {x}"] if i % 2 else self._plain(x))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # each letter is lower-cased by itself
        text = text.lower()
        return regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()

    def _learn(self, pieces: list[str]) -> None:
        words = [self.words.findall(piece) for piece in pieces]
        distinct = list({x for found in words for x in found})
        ids = dict(zip(distinct, self.vocabulary.merge([x.encode() for x in distinct]), strict=True)) if distinct else {}
        self.known.update((piece, ids[found[0]] if len(found) == 1 else b"".join([ids[x] for x in found])) for piece, found in zip(pieces, words, strict=True))

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self._pieces(x) for x in batch]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.known.update((f" {x}", i.to_bytes(4, "little")) for x, i in self.vocabulary.specials.items())  # no other piece has a space
        self._learn(list({x for found in pieces for x in found if x not in self.known}))
        known = self.known
        return [b"".join([known[x] for x in found]) for found in pieces]


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The tokens' texts with a space between them, word ends included, as the vocabulary has no decoder of its own."""
    return " ".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode whole texts: ``id``, ``ids`` (binary, little-endian unsigned 32-bit integers), ``n_tokens``.

    With ``decoded``, the text of the ids comes back too, as by ``decode_ids`` but in the same step, so
    that a task holds one copy of the vocabulary.

    One row for each input row; null and empty texts have no tokens. Special tokens written
    out in a text are encoded as such. ``path`` is a vocabulary file that the driver can
    read; its tables are sent to the executors. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(path))
    names = ["id", "ids", "n_tokens", *(["decoded"] if decoded else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for batch in batches:
            for first, end, block in texts.strings(batch.column("text")):
                ids = encoder.encode(block)
                columns = [batch.column("id").slice(first, end - first), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
                if decoded:
                    columns.append(pa.array([decode(sent.value, np.frombuffer(x, "<u4")) for x in ids], pa.string()))
                yield pa.record_batch(columns, names=names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids binary, n_tokens long" + ", decoded string" * decoded)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its column ``ids``; null ids give null."""
    sent = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(path))

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        return pa.array([None if not x.is_valid else decode(sent.value, np.frombuffer(x.as_py(), "<u4")) for x in ids], pa.string())

    return encoded.withColumn("decoded", run("ids"))


def document_tokens(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = encode_texts(tables.read(spark, data_dir, "documents"), path, decoded=True)
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
