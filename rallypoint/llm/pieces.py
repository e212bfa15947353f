"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The words of a block of texts are told apart once, and all distinct words are merged together: flat
symbol arrays, the lowest pair rank of each word by a segmented minimum, all leftmost occurrences of
that pair merged at once, and finished words taken out, until no pair remains. The ids equal those of
the sentencepiece library for BPE models with byte fallback and without text normalisation.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from rallypoint.llm.textblocks import blocks, schema_with

NONE = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1_500_000
LONG = 64


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Model:
    """Tables of one model: character symbols, pair merges, and the bytes that each id stands for."""

    def __init__(self, proto: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=proto)
        n = self.size = sp.vocab_size()
        pieces, scores = [sp.id_to_piece(i) for i in range(n)], [sp.get_score(i) for i in range(n)]
        plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if (self.byte_ids == sp.unk_id()).any() or sp.encode("ﬁ ①", out_type=str)[-1] == "1":
            raise ValueError("only models with byte fallback and without normalisation are supported")
        self.bos, self.eos = sp.bos_id(), sp.eos_id()
        self.ids = {pieces[i]: i for i in plain}
        order = {s: r for r, s in enumerate(sorted({scores[i] for i in plain}, reverse=True))}
        self.rank = np.full(n, NONE, np.int32)
        self.rank[plain] = [order[scores[i]] for i in plain]
        self.symbols = np.arange(n, n + 0x110000, dtype=np.int32)
        for i in plain:
            if len(pieces[i]) == 1:
                self.symbols[ord(pieces[i])] = i
        self.symbols[0x20] = self.symbols[0x2581]
        self.word_breaks = not any("▁" in p.lstrip("▁") for p in self.ids)
        #: Pieces after whose merge a better pair can arise: their occurrences are merged one by one.
        self.single = np.zeros(n, bool)
        keys, merged = [], []
        for p, i in self.ids.items():
            for k in range(1, len(p)):
                left, right = (self._symbol(x) for x in (p[:k], p[k:]))
                for part in (self.ids.get(p[:k]), self.ids.get(p[k:])):
                    if part is not None and self.rank[part] >= self.rank[i]:
                        self.single[part] = True
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(i)
        self._index(np.array(keys, np.uint64), np.array(merged, np.int32))
        #: Characters that stand side by side in some piece; no merge crosses any other place.
        self.meeting = np.array(sorted({int(self.symbols[ord(a)]) << 32 | int(self.symbols[ord(b)]) for p in self.ids for a, b in zip(p, p[1:], strict=False)}), np.int64)
        texts = [b"" if i == self.bos or i == self.eos or sp.is_control(i) else pieces[i].replace("▁", " ").encode() for i in range(n)]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        texts[sp.unk_id()] = " ⁇ ".encode()
        self.text_lengths = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _symbol(self, s: str) -> int | None:
        return self.ids.get(s, int(self.symbols[ord(s)]) if len(s) == 1 else None)

    def _index(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Open addressing: each key lies at its slot or at most `probes` slots after it."""
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.merged = np.full((1 << bits) + 64, 2**64 - 1, np.uint64), np.full((1 << bits) + 64, -1, np.int32)
        slots, todo, self.probes = (keys * _MIX) >> self.shift, np.arange(len(keys)), 0
        while len(todo):
            at = (slots[todo] + np.uint64(self.probes)).astype(np.int64)
            free = self.merged[at] < 0
            _, first = np.unique(at, return_index=True)
            put = np.zeros(len(todo), bool)
            put[first] = True
            put &= free
            self.keys[at[put]], self.merged[at[put]] = keys[todo[put]], merged[todo[put]]
            todo, self.probes = todo[~put], self.probes + 1
            if self.probes > 64:
                raise ValueError("pair table too dense")

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair merges into, or -1."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at = ((key * _MIX) >> self.shift).astype(np.int64)
        out = np.where(self.keys[at] == key, self.merged[at], -1)
        todo = np.flatnonzero((out < 0) & (self.merged[at] >= 0))
        for k in range(1, self.probes):
            if not len(todo):
                break
            hit = self.keys[at[todo] + k] == key[todo]
            out[todo[hit]] = self.merged[at[todo[hit]] + k]
            todo = todo[~hit & (self.merged[at[todo] + k] >= 0)]
        return out

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word to the end; returns the symbols left, word after word, and their number by word."""
        words = np.arange(len(lengths))
        done_words, done_symbols, done_lengths = [], [], []
        joins = np.full(len(symbols), -1, np.int32)
        ends = np.cumsum(lengths) - 1
        inner = np.ones(len(symbols), bool)
        inner[ends] = False
        at = np.flatnonzero(inner)
        joins[at] = self.pair(symbols[at], symbols[at + 1])
        while len(words):
            starts = np.cumsum(lengths) - lengths
            ranks = np.where(joins >= 0, self.rank[joins], NONE)
            least = np.minimum.reduceat(ranks, starts)
            over = least == NONE
            if over.any():
                keep = np.repeat(~over, lengths)
                done_words.append(words[over])
                done_lengths.append(lengths[over])
                done_symbols.append(symbols[~keep])
                words, lengths, symbols, joins, ranks, least = words[~over], lengths[~over], symbols[keep], joins[keep], ranks[keep], least[~over]
                if not len(words):
                    break
                starts = np.cumsum(lengths) - lengths
            of = np.repeat(np.arange(len(words)), lengths)
            chosen = np.flatnonzero(ranks == least[of])
            word = of[chosen]
            first = np.ones(len(chosen), bool)
            first[1:] = word[1:] != word[:-1]
            apart = np.ones(len(chosen), bool)
            apart[1:] = first[1:] | (chosen[1:] != chosen[:-1] + 1)
            index = np.arange(len(chosen))
            run = index - np.maximum.accumulate(np.where(apart, index, 0))
            taken = np.where(self.single[joins[chosen]], first, run % 2 == 0)
            chosen, word = chosen[taken], word[taken]
            symbols[chosen] = joins[chosen]
            gone = chosen + 1
            keep = np.ones(len(symbols), bool)
            keep[gone] = False
            place = np.cumsum(keep) - 1
            symbols, joins = symbols[keep], joins[keep]
            lengths = lengths - np.bincount(word, minlength=len(words))
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            chosen = place[chosen]
            fresh = np.concatenate([chosen, chosen[chosen > 0] - 1])
            joins[fresh] = -1
            fresh = fresh[~last[fresh]]
            joins[fresh] = self.pair(symbols[fresh], symbols[fresh + 1])
        if not done_words:
            return symbols, lengths
        words, lengths, symbols = (np.concatenate(x) for x in (done_words, done_lengths, done_symbols))
        order = np.argsort(words)
        starts = np.cumsum(lengths) - lengths
        return symbols[spread(starts[order], lengths[order])], lengths[order]

    def _parts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """`bounds` of words, with those longer than `LONG` characters cut wherever no merge can cross."""
        if not (np.diff(bounds) > LONG).any():
            return bounds
        long = np.repeat(np.diff(bounds) > LONG, np.diff(bounds))
        at = np.flatnonzero(long[1:])
        pairs = symbols[at].astype(np.int64) << 32 | symbols[at + 1]
        near = np.minimum(np.searchsorted(self.meeting, pairs), len(self.meeting) - 1)
        return np.union1d(bounds, at[self.meeting[near] != pairs] + 1)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, one after the other, and their number by word."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        more = np.concatenate([data[1:], np.zeros(3, np.uint8)]).astype(np.uint32) & 0x3F
        lead = data[chars].astype(np.uint32)
        code = lead.copy()
        for low, mask, tail in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
            at = np.flatnonzero(lead >= low)
            value = lead[at] & mask
            for k in range(tail):
                value = value << 6 | more[chars[at] + k]
            code[at] = value
        symbols, bounds = self.symbols[code], np.searchsorted(chars, offsets - offsets[0])
        parts = self._parts(symbols, bounds)
        symbols, lengths = self.merge(symbols, np.diff(parts))
        lengths = np.add.reduceat(lengths, np.searchsorted(parts, bounds[:-1]))
        rare = np.flatnonzero(symbols >= self.size)
        if not len(rare):
            return symbols, lengths
        texts = [chr(c).encode("utf-8", "surrogatepass") for c in (symbols[rare] - self.size).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[rare] = [len(t) for t in texts]
        out = np.repeat(symbols, sizes)
        out[spread((np.cumsum(sizes) - sizes)[rare], sizes[rare])] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        return out, np.add.reduceat(sizes, np.cumsum(lengths) - lengths)

    def encode(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Ids of every text with begin and end ids, block by block."""
        for block in blocks(texts, _BLOCK):
            if "▁".encode() in block.data.tobytes():
                block = next(blocks(pc.replace_substring(texts.slice(block.first, len(block)).cast(pa.large_string()), "▁", " "), _BLOCK))
            full = np.diff(block.offsets) > 0
            data = np.insert(block.data, block.offsets[:-1][full], 0x20)
            offsets = block.offsets + np.concatenate([[0], np.cumsum(full)])
            if not len(data):
                yield [np.array([self.bos, self.eos], np.int32)] * len(block)
                continue
            start = np.zeros(len(data), bool)
            if self.word_breaks:
                start[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
            start[offsets[:-1][full]] = True
            starts = np.flatnonzero(start)
            bounds = np.append(starts, len(data))
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
            ids, lengths = self.encode_words(words.dictionary)
            which = words.indices.to_numpy(zero_copy_only=False)
            sizes = lengths[which]
            flat = ids[spread((np.cumsum(lengths) - lengths)[which], sizes)]
            cuts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
            yield [np.concatenate([[self.bos], flat[a:b], [self.eos]]).astype("<i4") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of one id sequence; bytes that form no character become U+FFFD."""
        lengths = self.text_lengths[ids]
        data = self.text_bytes[spread(self.text_starts[ids], lengths)].tobytes()
        return data.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load(proto: bytes) -> Model:
    """The model's tables, built once per worker process."""
    return Model(proto)


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Add `ids` to every document: little-endian 32-bit ids with begin and end, as binary.

    `with_decoded` also adds `decoded`, the text that the ids stand for, in the same pass. A null text
    counts as empty and gives the two marks alone. All columns of `docs` are kept; columns with the
    added names are replaced. The model file is read where the job is planned and sent to the tasks.
    """
    with open(model_path, "rb") as f:
        proto = f.read()
    added = {"ids": "binary"} | ({"decoded": "string"} if with_decoded else {})
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(proto)
        for batch in batches:
            at = 0
            for ids in model.encode(batch.column("text")):
                rows = batch.slice(at, len(ids))
                at += len(ids)
                more = [pa.array([x.tobytes() for x in ids], pa.binary())]
                if with_decoded:
                    more.append(pa.array([model.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, *added])

    return docs.mapInArrow(run, schema_with(docs, **added))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add `decoded` to rows with `ids`: the text that the ids stand for; null ids give an empty text."""
    with open(model_path, "rb") as f:
        proto = f.read()
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(proto)
        for batch in batches:
            texts = [model.decode(np.frombuffer(x.as_buffer(), "<i4")) if x.is_valid else "" for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema_with(encoded, decoded="string"))
