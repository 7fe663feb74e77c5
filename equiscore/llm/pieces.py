"""Encode text as subword pieces with seeded merge-dropout, and decode it without loss.

The vocabulary is a SentencePiece model of the merge (BPE) type. A word starts as characters. All
neighbouring pairs that form a piece wait in the word's agenda, best score first. When a candidate
comes up, a hash keyed by seed, document and occurrence decides whether it is skipped. With a
dropout of 0 the result is the model's own segmentation; above that, words fall into more and
smaller pieces, each occurrence in its own way. A rerun gives the same pieces, and a copy of a text
under another key reads differently.

Characters outside the vocabulary become byte pieces. So does a literal "▁", which the model
uses for blanks; every text therefore decodes to itself.

Each document is encoded whole, in the task that reads it, and nothing is shuffled. What a word
becomes when given candidates are skipped is remembered up to a fixed number of cases, which changes
speed only.

Defined results for odd input: a null text has null pieces and decodes to null; an empty text has
no pieces; repeated rows are encoded alike; other columns are kept, and a column named like a
result is replaced by it; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from equiscore.llm.hashing import mixed

BLANK = "▁"
# A word with the blanks before it; line ends and literal blank marks stand alone.
UNITS = re.compile(f" *[^ \n{BLANK}]+| +|\n|{BLANK}")
REMEMBERED_CASES = 1_000_000
# A word of n characters has fewer than 3n candidates: up to this length, one bit each fits a 64-bit number.
SHORT_WORD = 21
TEXT_PER_BATCH = 1_000_000
# So many words are segmented together; bounds memory for very long texts.
WORDS_TOGETHER = 50_000
NONE = np.int64(1 << 62)


class Pieces:
    """The pieces of a model: which pairs merge, in which order, and the bytes each piece stands for."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.content: list[bytes] = [b""] * self.size
        self.byte_id: dict[int, int] = {}
        plain: dict[str, int] = {}
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.content[i] = bytes([int(piece[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                plain[piece] = i
                self.content[i] = piece.replace(BLANK, " ").encode()
        if len(self.byte_id) != 256:
            raise ValueError("the model has no byte pieces, so it can't decode every text without loss")
        self.characters = {" " if p == BLANK else p: i for p, i in plain.items() if len(p) == 1}
        pairs = sorted(
            (plain[p[:cut]] << 21 | plain[p[cut:]], i)
            for p, i in plain.items() for cut in range(1, len(p)) if p[:cut] in plain and p[cut:] in plain
        )
        self.pair_keys, self.pair_pieces = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        order = np.argsort([-processor.get_score(i) for i in range(self.size)], kind="stable")
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[order] = np.arange(self.size)
        self.by_rank = order

    def symbols(self, units: list[str]) -> np.ndarray:
        """One symbol per character: its piece, or a number beyond all pieces where it has none."""
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        distinct, where = np.unique(codes, return_inverse=True)
        return np.array([self.characters.get(chr(c), self.size + int(c)) for c in distinct], dtype=np.int64)[where]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair forms, NONE where it forms none."""
        keys = left << 21 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.rank[self.pair_pieces[at]], NONE)

    def ids(self, symbols: np.ndarray) -> list[int]:
        """Symbols as piece ids, characters without a piece as the pieces of their bytes."""
        out: list[int] = []
        for s in symbols.tolist():
            out += [s] if s < self.size else [self.byte_id[b] for b in chr(s - self.size).encode()]
        return out


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def segment_words(pieces: Pieces, units: list[str], skips: Callable) -> tuple[list[bytes], np.ndarray]:
    """The piece ids of every word, as packed 32-bit numbers, and how many candidates came up in it.

    All words are worked on together: in each turn every word takes the best candidate from its
    agenda, the leftmost of equals, and merges or skips it, as ``skips(words, turn)`` says. A skipped
    candidate comes back only if a neighbour's merge makes a new pair there.
    """
    lengths = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
    symbol, word = pieces.symbols(units), np.repeat(np.arange(len(units)), lengths)
    rank = np.full(len(symbol), NONE)
    inner = np.flatnonzero(word[:-1] == word[1:])
    rank[inner] = pieces.ranks(symbol[inner], symbol[inner + 1])
    done_words, done_symbols = [], []
    turns, turn = np.zeros(len(units), dtype=np.int64), 0
    while len(symbol):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        # Rank above, position below: the smallest is the best candidate, leftmost among equals.
        best = np.minimum.reduceat(np.where(rank < NONE, rank << 40 | np.arange(len(rank)), NONE), starts)
        idle = np.repeat(best == NONE, np.diff(np.r_[starts, len(word)]))
        at = best[best < NONE] & ((1 << 40) - 1)
        piece = pieces.by_rank[rank[at]]
        skipped = skips(word[at], turn)
        turn += 1
        turns[word[at]] = turn
        rank[at[skipped]] = NONE
        at, piece = at[~skipped], piece[~skipped]
        symbol[at] = piece
        done_words.append(word[idle])
        done_symbols.append(symbol[idle])
        keep = ~idle
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        symbol, word, rank = symbol[keep], word[keep], rank[keep]
        at = moved[at]
        fresh = np.concatenate([at, at[at > 0] - 1])
        rank[fresh] = NONE
        fresh = fresh[fresh + 1 < len(word)]
        fresh = fresh[word[fresh] == word[fresh + 1]]
        rank[fresh] = pieces.ranks(symbol[fresh], symbol[fresh + 1])
    words, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
    order = np.argsort(words, kind="stable")
    symbols = symbols[order]
    ends = np.cumsum(np.bincount(words, minlength=len(units)))
    packed, odd = symbols.astype(np.int32).tobytes(), set(words[order][symbols >= pieces.size].tolist())
    found = [packed[4 * a : 4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    for i in odd:
        start = int(ends[i - 1]) if i else 0
        found[i] = np.array(pieces.ids(symbols[start : int(ends[i])]), dtype=np.int32).tobytes()
    return found, turns


def chance(key: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """A number from 0 to 1 for each 64-bit key and number."""
    return (mixed(key + np.uint64(0x9E3779B97F4A7C15) * np.asarray(number + 1, dtype=np.uint64)) >> np.uint64(11)) / (1 << 53)


class Encoder:
    """Encodes and decodes whole texts.

    A case is a word and the candidates skipped in it. Its number leads to its pieces, and to the cases
    with one more candidate skipped.
    """

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 1):
        self.pieces, self.dropout, self.seed = load_pieces(model), dropout, seed
        self.forget()

    def forget(self) -> None:
        self.roots: dict[str, int] = {}
        self.further: dict[int, int] = {}
        self.words: list[str] = []
        self.found: list[bytes] = []
        self.skipped, self.turns = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add_cases(self, words: list[str], skipped: np.ndarray) -> None:
        """Segment words with the candidates skipped whose bits are set."""
        counts = [self.turns]
        for i in range(0, len(words), WORDS_TOGETHER):
            bits = skipped[i : i + WORDS_TOGETHER]
            found, turns = segment_words(
                self.pieces, words[i : i + WORDS_TOGETHER], lambda w, turn: (bits[w] >> np.uint64(turn)) & np.uint64(1) == 1)
            self.found += found
            counts.append(turns)
        self.words += words
        self.skipped, self.turns = np.r_[self.skipped, skipped], np.concatenate(counts)

    def segment_short(self, units: list[str], keys: np.ndarray) -> list[bytes]:
        """The pieces of each occurrence of a short word: draw the next skipped candidate until none is left."""
        if len(self.found) > REMEMBERED_CASES:
            self.forget()
        new = list(dict.fromkeys(u for u in units if u not in self.roots))
        self.roots.update(zip(new, range(len(self.found), len(self.found) + len(new))))
        self.add_cases(new, np.zeros(len(new), np.uint64))
        case = np.fromiter(map(self.roots.__getitem__, units), np.int64, len(units))
        open_, at, draw = np.arange(len(units) if self.dropout > 0 else 0), np.full(len(units), -1), 0
        while len(open_):
            # The number of merges before the next skip is geometric, as each candidate is skipped by the same chance.
            with np.errstate(divide="ignore"):
                merges = np.log1p(-chance(keys[open_], draw)) / np.log1p(-self.dropout)
            at[open_] += 1 + np.minimum(merges, 64).astype(np.int64)
            open_ = open_[at[open_] < self.turns[case[open_]]]
            steps, where = np.unique(case[open_] << 6 | at[open_], return_inverse=True)
            fresh = np.array([x for x in steps.tolist() if x not in self.further], dtype=np.int64)
            self.further.update(zip(fresh.tolist(), range(len(self.found), len(self.found) + len(fresh))))
            self.add_cases([self.words[x] for x in (fresh >> 6).tolist()],
                           self.skipped[fresh >> 6] | np.uint64(1) << (fresh & 63).astype(np.uint64))
            case[open_] = np.fromiter(map(self.further.__getitem__, steps.tolist()), np.int64, len(steps))[where]
            draw += 1
        return list(map(self.found.__getitem__, case.tolist()))

    def segment_long(self, units: list[str], keys: np.ndarray) -> list[bytes]:
        """The pieces of each occurrence of a long word; few of them recur in the same way."""
        found: list[bytes] = []
        for i in range(0, len(units), WORDS_TOGETHER):
            own = keys[i : i + WORDS_TOGETHER]
            found += segment_words(self.pieces, units[i : i + WORDS_TOGETHER], lambda w, turn: chance(own[w], turn) < self.dropout)[0]
        return found

    def encode_all(self, texts: Iterable[str], keys: Iterable[str]) -> list[np.ndarray]:
        """The piece ids of each text; its key and a word's place decide what is skipped. A blank is put before each text."""
        rows = [UNITS.findall(" " + t) if t else [] for t in texts]
        units, sizes = [u for row in rows for u in row], np.array([len(row) for row in rows], dtype=np.int64)
        names = np.array([int.from_bytes(blake2b(b"%d:" % self.seed + k.encode(), digest_size=8).digest()) for k in keys], np.uint64)
        ends = np.cumsum(sizes)
        places = np.arange(len(units)) - np.repeat(ends - sizes, sizes)
        own = mixed(np.repeat(names, sizes) + places.astype(np.uint64))
        short = np.fromiter(map(len, units), np.int64, len(units)) <= SHORT_WORD
        found = np.empty(len(units), dtype=object)
        for chosen, segment in ((np.flatnonzero(short), self.segment_short), (np.flatnonzero(~short), self.segment_long)):
            if len(chosen):
                found[chosen] = segment([units[i] for i in chosen.tolist()], own[chosen])
        return [np.frombuffer(b"".join(found[a:b]), dtype=np.int32) for a, b in zip((ends - sizes).tolist(), ends.tolist())]

    def encode(self, text: str, key: str = "") -> list[int]:
        return self.encode_all([text], [key])[0].tolist()

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.pieces.content.__getitem__, ids))[1:].decode()


def read_model(docs: DataFrame, path: str) -> bytes:
    """The model file's bytes, read by Spark so that any store it knows will do. Models are a few MB at most."""
    return bytes(docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", dropout: float = 0.1,
                     seed: int = 1) -> DataFrame:
    """Add pieces (array of ids), n_pieces and lossless (whether decoding gives the text back); drops the text."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(docs, model_path))
    others = [c for c in docs.columns if c not in (text, "pieces", "n_pieces", "lossless")]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(key).cast("string").alias("_key"), F.col(text).alias("_text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value, dropout, seed)
        for batch in batches:
            texts, keys = batch.column("_text").to_pylist(), batch.column("_key").to_pylist()
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size < TEXT_PER_BATCH):
                    size += len(texts[stop] or "")
                    stop += 1
                yield with_pieces(batch.slice(start, stop - start), encoder, texts[start:stop], keys[start:stop])
                start = stop

    def with_pieces(batch: pa.RecordBatch, encoder: Encoder, texts: list, keys: list) -> pa.RecordBatch:
        ids = encoder.encode_all((t or "" for t in texts), (k or "" for k in keys))
        missing = np.array([t is None for t in texts], dtype=bool)
        lossless = [None if t is None else encoder.decode(i.tolist()) == t for t, i in zip(texts, ids)]
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        pieces = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), mask=pa.array(missing))
        columns = [batch.column(c) for c in others]
        columns += [pieces, pa.array(sizes, pa.int64(), mask=missing), pa.array(lossless, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, names=[*others, "pieces", "n_pieces", "lossless"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("_key", "_text"))
    return rows.mapInArrow(encoded, f"{kept}, pieces array<int>, n_pieces bigint, lossless boolean")

