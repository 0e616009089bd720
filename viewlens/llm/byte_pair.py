"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces (words with their leading space, numbers, punctuation, white
space), and each piece is merged on its own: its symbols form a doubly linked list, and a
priority queue of (merge rank, position) says which neighbours join next. Queue entries
whose symbols have changed since they were pushed are skipped. Decoding concatenates the
vocabulary's byte strings.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from viewlens.llm.common import Memory, documents, text_batches

#: The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict:
    """The parts of a tokenizer file that encoding needs, as plain values that tasks can share."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, letters = content["model"], byte_alphabet()
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ids = model["vocab"]
    strings = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in added}
    ranks: dict[int, dict[int, int]] = {}
    for rank, (a, b) in enumerate(pairs):
        ranks.setdefault(ids[a], {})[ids[b]] = rank
    return {
        "bytes": [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])],
        "ranks": ranks,
        "merged": [ids[a + b] for a, b in pairs],
        "strings": strings | {i: token.encode() for token, i in added.items()},
        "added": added,
    }


class Irregular(Exception):
    """White space runs that cannot be cut at single spaces."""


class BytePairCodec:
    """Encoder and decoder over a vocabulary read by ``read_vocabulary``."""

    def __init__(self, vocabulary: dict):
        self.byte_ids, self.merged = vocabulary["bytes"], vocabulary["merged"]
        self.strings, self.added = vocabulary["strings"], vocabulary["added"]
        # For each token id, the look-up of the rank at which it joins a right neighbour.
        nothing: dict[int, int] = {}
        self.joins = [vocabulary["ranks"].get(i, nothing).get for i in range(max(self.strings) + 1)]
        self.find_pieces = regex.compile(PIECES).findall
        special = "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True))
        self.special = regex.compile(f"({special})") if special else None
        self.pieces = Memory(self.merge, 100_000)
        self.words = Memory(self.encode_word, 1_000_000)

    def merge(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece."""
        joins, merged = self.joins, self.merged
        symbols = [self.byte_ids[b] for b in piece.encode()]
        n = len(symbols)
        bits = n.bit_length()
        place = (1 << bits) - 1
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank at which each symbol joins its right neighbour, -1 for never; a queue entry
        # (rank, then position in the lowest bits) is stale once the rank at its position has changed.
        ranks = [joins[a](b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        queue = [rank << bits | at for at, rank in enumerate(ranks) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry >> bits, entry & place
            if ranks[left] != rank:
                continue
            gone = after[left]
            symbols[left] = joined = merged[rank]
            symbols[gone] = ranks[gone] = -1
            right = after[left] = after[gone]
            if right < n:
                before[right] = left
                ranks[left] = rank = joins[joined](symbols[right], -1)
                if rank >= 0:
                    heappush(queue, rank << bits | left)
            else:
                ranks[left] = -1
            at = before[left]
            if at >= 0:
                ranks[at] = rank = joins[symbols[at]](joined, -1)
                if rank >= 0:
                    heappush(queue, rank << bits | at)
        return tuple([s for s in symbols if s >= 0])

    def encode_plain(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.find_pieces(text))))

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of a word with the single space before it.

        Letters alone are one piece; so are those before a single other character, such as a comma.
        """
        if word.isalpha():
            return self.merge(" " + word)
        if word[:-1].isalpha():
            return self.words[word[:-1]] + self.pieces[word[-1]]
        if not word or word[0].isspace():
            raise Irregular
        return tuple(self.encode_plain(" " + word))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; an added token's string becomes that token.

        No piece reaches over a single space between words, so texts are looked up word by
        word; texts with longer runs of white space are cut by the pattern as a whole.
        """
        if self.special and any(t in text for t in self.added):
            parts = self.special.split(text)
            return [i for p in parts for i in ([self.added[p]] if p in self.added else self.encode_part(p))]
        return self.encode_part(text)

    def encode_part(self, text: str) -> list[int]:
        first, *words = text.split(" ")
        try:
            ids = self.encode_plain(first)
            ids.extend(chain.from_iterable(map(self.words.__getitem__, words)))
            return ids
        except Irregular:
            return self.encode_plain(text)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no whole character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_of(shared: Broadcast) -> BytePairCodec:
    """One codec for all tasks of a worker process, so that its memory lasts."""
    return BytePairCodec(shared.value)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise every whole text: ``doc_id, token_ids, restored``.

    ``restored`` tells whether decoding the ids gives the text back. Null and empty texts have
    no tokens. Every row is encoded on its own, so repeated rows give repeated results. The
    file is read by the driver and its values, of a fixed size, go to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def encode(frames):
        codec = codec_of(shared)
        for frame, texts in text_batches(frames):
            ids = [codec.encode(t) for t in texts]
            restored = [codec.decode(x) == t for x, t in zip(ids, texts)]
            ids = [np.array(x, np.int32) for x in ids]
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "token_ids": ids, "restored": restored})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id bigint, token_ids array<int>, restored boolean")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts of ``token_ids``: ``doc_id, text``. Null ids give the empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def decode(frames):
        codec = codec_of(shared)
        for frame in frames:
            texts = [codec.decode(() if ids is None else ids) for ids in frame["token_ids"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": texts})

    return tokens.select("doc_id", "token_ids").mapInPandas(decode, "doc_id bigint, text string")


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``tokenizer_dir``, by default the folder TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the
    decoded text in UTF-8, so two tokenisations can be compared without moving them. Null
    and empty texts count no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def digest(frames):
        codec = codec_of(shared)
        names = {i: str(i) for i in codec.strings}
        for frame, texts in text_batches(frames):
            rows = []
            for text in texts:
                ids = codec.encode(text)
                listed = ",".join(map(names.__getitem__, ids)).encode()
                rows.append((len(ids), sha256(listed).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(digest, schema)


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, with the 50k byte-level vocabulary."""
    return token_digests(documents(spark, tables_dir), vocabulary_file(tokenizer_dir))
