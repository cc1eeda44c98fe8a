"""Byte-pair encoding and decoding with a public vocabulary file.

The file's own normaliser and splitting pattern cut a text into words; merging is done
here. The symbols of a word form a doubly linked list, and
a heap holds the ranks of the merges that neighbours allow. The lowest rank is applied
first, leftmost on ties; heap entries whose symbols have changed since are skipped.

Both steps only look within a run of characters without white space, so results are
kept per run, as packed ids, and most runs of a text are lookups. Decoding joins vocabulary strings.

Defined results: NULL text counts as empty and gives no tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Unicode white space. Python's own \s also has the separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
KEPT_RUNS = 400_000
KEPT_RUN_CHARS = 64
_ID_BITS = 20
_PLACE_BITS, _PLACE_MASK = 32, (1 << 32) - 1


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def byte_symbols() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes text by the vocabulary and merges of a tokenizers JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, added = data["model"], data["added_tokens"]
        if model["type"] != "BPE" or any(t["normalized"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("only byte-pair vocabularies with plain added tokens are supported")
        self._vocab: dict[str, int] = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        # Pair of ids, packed in one integer -> rank of the merge; rank -> the id it makes.
        self._merges: dict[int, int] = {}
        self._made: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[self._vocab[left] << _ID_BITS | self._vocab[right]] = rank
            self._made.append(self._vocab[left + right])
        self._added = {t["content"]: t["id"] for t in added}
        names = "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        self._added_pattern = re.compile(f"({names})") if names else None
        library = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        split, byte_level = data["pre_tokenizer"]["pretokenizers"]
        if not (split["invert"] and split["behavior"] == "Removed" and byte_level["type"] == "ByteLevel"):
            raise ValueError("only vocabularies that keep the matches of one pattern are supported")
        self._find_words = regex.compile(split["pattern"]["Regex"]).findall
        self._symbols = byte_symbols()
        # Ids of a byte within a word and at its end; a byte that the vocabulary lacks has none.
        self._inner = [self._vocab.get(s) for s in self._symbols]
        self._last = [self._vocab.get(s + self._suffix) for s in self._symbols]
        self._find_runs = re.compile(f"[^{WHITE_SPACE}]+").findall
        self._runs: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        runs = [self._find_runs(text) for text in texts]
        known = self._runs
        for kept in (known, self._words):
            if len(kept) > KEPT_RUNS:
                kept.clear()
        unseen = list(set(chain.from_iterable(runs)).difference(known))
        known.update(zip(unseen, self._encode_runs(unseen)))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, r)), np.int32) for r in runs]
        for run in unseen:
            if len(run) > KEPT_RUN_CHARS:
                del known[run]
        return ids

    def _encode_runs(self, runs: list[str]) -> Iterator[bytes]:
        """Ids of each run; runs without an added token are normalised and split together."""
        plain = [r for r in runs if not (self._added_pattern and self._added_pattern.search(r))]
        encoded = dict(zip(plain, self._encode_plain(plain)))
        for run in runs:
            if run in encoded:
                yield encoded[run]
                continue
            ids = b""
            for part in self._added_pattern.split(run):
                if part in self._added:
                    ids += _packed([self._added[part]])
                elif part:
                    ids += next(self._encode_plain([part]))
            yield ids

    def _encode_plain(self, runs: list[str]) -> Iterator[bytes]:
        text = " ".join(runs)
        normal = self._normalizer.normalize_str(text) if self._normalizer else text
        known = self._words
        for run in normal.split(" "):
            if run.isalpha():
                words = [run]
            else:
                # Unassigned characters are not printable, and Unicode versions differ on them.
                words = self._find_words(run) if run.isprintable() else self._library_words(run)
            ids = b""
            for word in words:
                if (merged := known.get(word)) is None:
                    known[word] = merged = self._merge(word)
                ids += merged
            yield ids

    def _library_words(self, run: str) -> list[str]:
        byte_of = {symbol: b for b, symbol in enumerate(self._symbols)}
        pieces = (piece for piece, _ in self._splitter.pre_tokenize_str(run))
        return [bytes(map(byte_of.__getitem__, piece)).decode() for piece in pieces]

    def _merge(self, word: str) -> bytes:
        data = word.encode()
        ids = [self._inner[b] for b in data]
        ids[-1] = self._last[data[-1]]
        if None in ids:
            ids = [i for i in ids if i is not None]
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank_of, made_by = self._merges.get, self._made
        # The merge that each symbol allows with the next one, None if there is none.
        ranks = [rank_of(left << _ID_BITS | right) for left, right in zip(ids, ids[1:])]
        ranks.append(None)
        # Heap entries: the rank of a merge, then the place of its left symbol.
        heap = [rank << _PLACE_BITS | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, rank = entry & _PLACE_MASK, entry >> _PLACE_BITS
            if ranks[i] != rank:
                continue  # stale: one of the two symbols has been merged since
            j = after[i]
            ids[i] = made = made_by[rank]
            ids[j] = -1
            ranks[i] = ranks[j] = None
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                ranks[i] = rank = rank_of(made << _ID_BITS | ids[j])
                if rank is not None:
                    heappush(heap, rank << _PLACE_BITS | i)
            if (h := before[i]) >= 0:
                ranks[h] = rank = rank_of(ids[h] << _ID_BITS | made)
                if rank is not None:
                    heappush(heap, rank << _PLACE_BITS | h)
        return _packed([x for x in ids if x >= 0])


class BytePairDecoder:
    """Turns token ids back into text by the vocabulary of a tokenizers JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._strings = {i: s for s, i in chain(data["model"]["vocab"].items(), added.items())}
        self._decoder = Tokenizer.from_str(definition).decoder if data["decoder"] else None

    def decode(self, ids: list[int]) -> str:
        strings = map(self._strings.__getitem__, ids)
        return self._decoder.decode(list(strings)) if self._decoder else " ".join(strings)


def _shared_definition(df: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    """The file is read once by the driver; its size does not depend on the data."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BytePairEncoder:
    """One encoder for all tasks of a worker process, so that later ones find common words merged."""
    return BytePairEncoder(definition)


@lru_cache(maxsize=1)
def _decoder(definition: str) -> BytePairDecoder:
    return BytePairDecoder(definition)


def encode_text(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, token_ids) for every whole text."""
    definition = _shared_definition(docs, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = _encoder(definition.value).encode
        for batch in batches:
            for part in _parts(batch):
                ids = encode_texts([text or "" for text in part.column("text").to_pylist()])
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "token_ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_tokens(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every row of (doc_id, token_ids) with its decoded text."""
    definition = _shared_definition(tokens, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = _decoder(definition.value).decode
        for batch in batches:
            for part in _parts(batch):
                texts = [decode_one(ids.values.to_numpy().tolist()) for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, text string")


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Short batches, so that no more than a few texts are held in several forms at once."""
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)
