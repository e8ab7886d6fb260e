"""Exact byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding gives every prefix of a word exactly one last token.  An
automaton over the vocabulary lists the tokens that end at each position; the
right one is the token that follows the last token of the shorter prefix in the
way the merge rules would leave the two side by side.  Following these last
tokens back from the end gives the ids, in time that grows with the word."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "\0"
CACHED_WORDS = 200_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if printable, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixEncoder:
    """Encoder and decoder of a vocabulary file with word-end tokens.

    ``spec`` is the file's text.  Encoding is that of the file's settings: texts
    are cut at its added tokens, normalised (NFC, lower case), split by its
    pattern and encoded word by word."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model, end = data["model"], data["model"]["end_of_word_suffix"]

        def plain(token: str) -> str:
            return token.removesuffix(end) + WORD_END if token.endswith(end) else token

        self.names = {i: t for t, i in model["vocab"].items()}
        self.ids = {plain(t): i for t, i in model["vocab"].items()}
        self.ranks = {tuple(map(plain, m)): i for i, m in enumerate(
            m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names |= {i: t for t, i in self.added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.letters = {b: letter for b, letter in byte_letters().items()}
        self.follows = lru_cache(1 << 18)(self._follows)
        self.words: dict[str, bytes] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merge rules, lowest rank first."""
        while len(symbols) > 1:
            pairs = [(self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:]))]
            rank, i = min(pairs)
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]
        return symbols

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' symbols anew gives just these two."""
        symbols = list(left + right)
        if symbols[-1] == WORD_END:
            symbols[-2:] = [symbols[-2] + WORD_END]
        return self.merged(symbols) == ([left, right] if left else [right])

    def word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        text = "".join(map(self.letters.__getitem__, word.encode("utf-8", "surrogatepass"))) + WORD_END
        last: list[str | None] = [None] * (len(text) + 1)
        last[0] = ""
        for end, token in self.automaton.iter(text):
            start = end + 1 - len(token)
            if end != len(text) - 2 and last[end + 1] is None and last[start] is not None \
                    and self.follows(last[start], token):
                last[end + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(self.ids[last[at]])
            at -= len(last[at])
        return np.array(ids[::-1], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        out = []
        for piece in self.cut.split(text):
            if piece in self.added:
                out.append(np.array([self.added[piece]], dtype="<u4").tobytes())
                continue
            # A capital sigma is lowered alike at a word's end and inside it.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in self.split.findall(piece):
                ids = self.words.get(word)
                if ids is None:
                    if len(self.words) >= CACHED_WORDS:
                        self.words.clear()
                    ids = self.word(word)
                    if len(word) < 64:
                        self.words[word] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by a space, as the file names no decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(1)
def _encoder(spec: str) -> PrefixEncoder:
    return PrefixEncoder(spec)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` per document: the token ids of its
    whole text as little-endian unsigned 32-bit integers and their decoded text.

    ``vocabulary`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names; it is read once and sent to the tasks.
    Null and empty texts have no tokens.  Repeated rows each get their result,
    other columns are ignored, an empty table gives an empty result."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = _encoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [encoder.encode(t or "") for t in rows["text"].to_pylist()]
                yield pa.record_batch({"doc_id": rows["doc_id"], "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                                       "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array(map(encoder.decode, ids), pa.string())})

    return (docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"cast(`{text}` as string) text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string"))
