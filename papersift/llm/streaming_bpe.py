"""BPE as a streaming transducer: ids leave as soon as no later text can change them."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse, repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from papersift.llm.storage import text_rows
from papersift.llm.vocabularies import read_bytes

# White space as the normaliser sees it; no piece of text reaches across it.
CHUNK = regex.compile(r"[^\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Characters at which str.split cuts although they are no white space to the normaliser.
SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHED = 400_000


class KnownIds(dict):
    """Ids by text; those of a text not held yet are encoded, and remembered if the text is short."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> tuple[int, ...]:
        ids = tuple(self.encode(text))
        if len(text) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[text] = ids
        return ids


class Transducer:
    """Encodes and decodes with the merge list of a tokeniser file whose pieces end at white space."""

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        rules = json.loads(data)
        self.library = Tokenizer.from_buffer(data)
        self.vocab: dict[str, int] = rules["model"]["vocab"]
        self.word_end: str = rules["model"].get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in rules["model"]["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.lookahead = sufficient_lookahead(pairs, self.word_end)
        self.chunks = KnownIds(self.encode_chunk)
        self.pieces = KnownIds(self.encode_piece)
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.byte_level = (rules.get("decoder") or {}).get("type") == "ByteLevel"

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to ``symbols``, lowest rank first."""
        rank, none = self.ranks.get, len(self.ranks)
        costs = [*map(rank, zip(symbols, symbols[1:]), repeat(none)), none]  # the last symbol has no pair
        while (best := min(costs)) < none:
            i = costs.index(best)
            symbols[i] = token = symbols[i] + symbols.pop(i + 1)
            del costs[i]
            if i + 1 < len(symbols):
                costs[i] = rank((token, symbols[i + 1]), none)
            if i:
                costs[i - 1] = rank((symbols[i - 1], token), none)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one piece, holding at most four times the lookahead in memory.

        A token that starts at least ``lookahead`` symbols before the end of what has been read can
        no longer change, so it is emitted, and merging starts anew behind it.
        """
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= 4 * self.lookahead:
                at = 0
                for token in self.merge(held.copy()):
                    if at + self.lookahead > len(held):
                        break
                    yield self.vocab[token]
                    at += len(token)
                held = held[at:]
        yield from (self.vocab[token] for token in self.merge(held))

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of text without white space, from the tokeniser's own normaliser and piece rules."""
        ids: list[int] = []
        for part in self.marks.split(chunk) if self.marks else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                text = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text):
                    ids += self.pieces[piece]
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        symbols = [*piece[:-1], piece[-1] + self.word_end]
        if len(symbols) < 4 * self.lookahead:  # the stream would hold all of it anyway
            return [self.vocab[token] for token in self.merge(symbols)]
        return list(self.stream(symbols))

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks, normalised and cut into pieces by one library call for all."""
        text = " ".join(chunks)
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        parts = text.split(" ")
        if len(parts) != len(chunks):
            return  # the normaliser adds or drops spaces: encode_chunk takes them one by one
        if len(self.chunks) + len(chunks) > CACHED:
            self.chunks.clear()
        pieces = iter(self.library.pre_tokenizer.pre_tokenize_str(text))
        piece, (start, _) = next(pieces, ("", (len(text), 0)))
        end = -1
        for chunk, part in zip(chunks, parts):
            end += 1 + len(part)
            ids: list[int] = []
            while start < end:
                ids += self.pieces[piece]
                piece, (start, _) = next(pieces, ("", (len(text), 0)))
            self.chunks[chunk] = tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, as the tokeniser library gives them without added special tokens."""
        chunks = CHUNK.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        new = [c for c in filterfalse(self.chunks.__contains__, set(chunks)) if len(c) <= 64]
        if new := [c for c in new if not (self.marks and self.marks.search(c))]:
            self.learn(new)
        return list(chain.from_iterable(map(self.chunks.__getitem__, chunks)))

    def decoder(self) -> IdDecoder:
        return IdDecoder(self)


class IdDecoder:
    """Turns ids into text part by part; what a part leaves open is carried to the next.

    With a byte-level vocabulary the state is an unfinished UTF-8 character. A vocabulary without a
    decoder of its own gives its tokens separated by spaces, and the state is whether one came before.
    """

    def __init__(self, rules: Transducer):
        self.rules, self.begun = rules, False
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        tokens = map(self.rules.tokens.__getitem__, ids)
        if self.rules.byte_level:
            to_byte = byte_letters()
            return self.utf8.decode(bytes(b for t in tokens for b in (t.encode() if t in self.rules.special else map(to_byte.__getitem__, t))), final)
        text = " ".join(tokens)
        text = " " + text if self.begun and ids else text
        self.begun |= bool(ids)
        return text


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 as itself, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(pairs: list[tuple[str, str]], word_end: str = "") -> int:
    """How many symbols, from a token's start on, can decide whether that token stands.

    ``reach[t]`` is that number for token t at the current rank. A merge (l, r) needs both parts to
    stand, so its product reaches as far as either; and l, which the merge may consume, now also
    depends on all that decides about r. Going through the merges by rank gives a bound for the list.
    """
    size = lambda t: len(t) - len(word_end) if word_end and t.endswith(word_end) else len(t)
    reach: dict[str, int] = {}
    for left, right in pairs:
        far = max(reach.get(left, 1), size(left) + reach.get(right, size(right)))
        reach[left] = far
        reach[left + right] = max(far, reach.get(left + right, 0))
    return max(reach.values(), default=1)


@lru_cache(maxsize=2)
def transducer(data: bytes) -> Transducer:
    return Transducer(data)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every whole text, and the text they decode to.

    Ids equal the tokeniser library's without added special tokens. A null text is empty: no ids
    and an empty text. Repeated rows are encoded each for itself.
    """
    data = read_bytes(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = transducer(data)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [rules.encode((t.as_py() or b"").decode("utf-8", "replace")) for t in part.column(1)]
                texts = [rules.decoder().feed(i, final=True) for i in ids]
                arrays = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "ids", "decoded"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
