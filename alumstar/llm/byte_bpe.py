"""Byte-level BPE encoding and decoding on numpy matrices.

Texts are split into pieces by character class, each distinct piece of a block is encoded
once, and pieces of similar length share a padded matrix. In each round every row merges its
leftmost pair of least rank; pair ranks come from a hash table, and the matrix is compacted by
one column. Ids equal those of the tiktoken library for the same rank file, without special
tokens, and decoding gives back the exact bytes.

Null or empty text has no tokens. Texts of any length are encoded whole. Repeated rows are
treated alike; an empty table gives an empty result. Columns of the input named like an added
one are replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.llm.text_arrays import blocks, mix, span_hashes, word_hashes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Larger blocks share more pieces; 4 MB keep a worker below 300 MB.
BLOCK_BYTES = 1 << 22
LONG_PIECE = 128
_NONE = np.int32(2**31 - 1)
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for each code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[_WHITE_SPACE] = _WHITE
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each UTF-8 byte belongs to."""
    table = _character_classes()
    classes = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        first, *rest = (padded[lead + k].astype(np.int32) for k in range(4))
        low = [r & 0x3F for r in rest]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = np.where(size == 2, (first & 0x1F) << 6 | low[0], np.where(
            size == 3, (first & 0x0F) << 12 | low[0] << 6 | low[1], (first & 0x07) << 18 | low[0] << 12 | low[1] << 6 | low[2]))
        own = table[np.minimum(point, 0x10FFFF)]
        for k in range(4):
            part = size > k
            classes[lead[part] + k] = own[part]
    return classes


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every piece: contractions, and runs of one class with one space before them.

    White space before a piece is its own piece, except for a last blank, which joins the
    piece that follows, and any other last white-space character, which stands alone.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    classes = _byte_classes(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    change = edge.copy()
    change[1:n] |= classes[1:] != classes[:-1]
    starts = np.flatnonzero(change[:n])
    ends = np.append(starts[1:], n)
    begin = np.zeros(n + 3, bool)
    white = classes[starts] == _WHITE
    begin[starts[white]] = True
    last = ends[white & ~edge[ends]]
    last = last[data[last - 1] != 0x20]
    begin[last - np.where(data[last - 1] < 0x80, 1, np.where(data[last - 2] >= 0xC0, 2, 3))] = True
    solid, solid_ends = starts[~white], ends[~white]
    joined = (solid > 0) & (data[solid - 1] == 0x20) & ~edge[solid]
    begin[solid - joined] = True
    mark = solid[~joined & (data[solid] == 0x27) & (solid_ends == solid + 1) & ~edge[solid_ends]]
    if len(mark):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        change = np.concatenate([change, np.ones(3, bool)])
        one, two = padded[mark + 1], padded[mark + 2]
        short = np.isin(one, list(b"stmd"))
        long = ~change[mark + 2] & np.logical_or.reduce([(one == a) & (two == b) for a, b in (b"re", b"ve", b"ll")])
        mark, after = mark[short | long], (mark + np.where(short, 2, 3))[short | long]
        begin[mark + 1] = False
        begin[after[~change[after]]] = True
    return np.flatnonzero(begin[:n])


def _ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes begins[i] ... begins[i] + sizes[i] - 1, one row after the other."""
    stops = np.cumsum(sizes)
    return np.repeat(begins - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_lines: bytes):
        self.rank_lines = rank_lines

    def __getstate__(self):
        return {"rank_lines": self.rank_lines}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read the rank file; only its few hundred kilobytes travel to the executors."""
        with open(path, "rb") as file:
            return cls(file.read())

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.rank_lines.splitlines())}

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens, sorted, with their ids."""
        sizes = np.fromiter(map(len, self.ranks), np.int64)
        stops = np.cumsum(sizes)
        hashes = span_hashes(np.frombuffer(b"".join(self.ranks), np.uint8), stops - sizes, stops)
        order = np.argsort(hashes)
        return hashes[order], np.fromiter(self.ranks.values(), np.int32)[order]

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Open-addressing table from pairs of ids to the id of their union."""
        found = {(left, right): rank for token, rank in self.ranks.items() for k in range(1, len(token))
                 if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None}
        keys = np.array([left << 32 | right for left, right in found], np.int64)
        values = np.fromiter(found.values(), np.int32)
        size = 1 << (4 * len(keys)).bit_length()
        table, merged = np.full(size, -1, np.int64), np.full(size, _NONE, np.int32)
        slot = (mix(keys.view(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
        while len(keys):
            free = table[slot] < 0
            table[slot[free]] = keys[free]
            placed = table[slot] == keys
            merged[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & (size - 1)
        return table, merged

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each union, or ``_NONE`` where it is no token."""
        table, merged = self._pairs
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = (mix(keys.view(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)
        result = np.full(len(keys), _NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        while len(open_):
            at = slot[open_]
            there = table[at]
            hit = there == keys[open_]
            result[open_[hit]] = merged[at[hit]]
            open_ = open_[~hit & (there >= 0)]
            slot[open_] = (slot[open_] + 1) & (len(table) - 1)
        return result

    def _encode_matrix(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows padded with -1; returns the ids in the same shape and the number left in each."""
        done, sizes = np.full_like(ids, -1), (ids >= 0).sum(1)
        rows = np.arange(len(ids))
        ranks = self._merge_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            open_ = best != _NONE
            if not open_.all():
                done[rows[~open_], :ids.shape[1]] = ids[~open_]
                rows, ids, ranks, at, best = rows[open_], ids[open_], ranks[open_], at[open_], best[open_]
                if not len(rows):
                    break
            line, width = np.arange(len(rows)), ids.shape[1]
            sizes[rows] -= 1
            ids[line, at] = best
            ids = ids[np.arange(width)[None, :] != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1)[None, :] != at[:, None]].reshape(len(rows), width - 2)
            for side in (at - 1, at):  # the two pairs that hold the new token
                inside = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[inside, side[inside]] = self._merge_ranks(ids[inside, side[inside]], ids[inside, side[inside] + 1])
        return done, sizes

    def _encode_long(self, ids: np.ndarray) -> np.ndarray:
        """Encode one long piece, merging all places of the least pair at once where order cannot matter."""
        ranks = self._merge_ranks(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == best)
            group = np.flatnonzero(np.diff(at, prepend=-9) > 1)  # overlapping places, as in "aaa": take every other
            at = at[(at - np.repeat(at[group], np.diff(group, append=len(at)))) % 2 == 0]
            new = np.full(len(at), best, np.int32)
            after = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            before = np.where(at > 0, ids[at - 1], -1)
            before[1:][at[1:] == at[:-1] + 2] = best
            if min(self._merge_ranks(new, after).min(), self._merge_ranks(before, new).min()) < best:
                at = at[:1]  # a new token would merge again before the next place is reached
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
            ranks = self._merge_ranks(ids[:-1], ids[1:])
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and the offsets that bound each text in them."""
        starts = split_pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        distinct, example, piece = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        begins, lengths = starts[example], (ends - starts)[example]
        known, known_ids = self._known
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        whole = known[at] == distinct
        sizes = np.ones(len(distinct), np.int64)
        parts, owners = [known_ids[at[whole]]], [np.flatnonzero(whole)]
        low, high = 1, 8
        while (todo := np.flatnonzero(~whole & (lengths > low))).size:
            if high > LONG_PIECE:
                for row in todo:
                    ids = self._encode_long(self._bytes[data[begins[row]:begins[row] + lengths[row]]])
                    sizes[row] = len(ids)
                    parts.append(ids)
                    owners.append(np.full(len(ids), row))
                break
            todo = todo[lengths[todo] <= high]
            for rows in np.array_split(todo, max(1, len(todo) * high // (1 << 20))) if len(todo) else []:
                columns = np.arange(high)[None, :]
                inside = columns < lengths[rows, None]
                ids, sizes[rows] = self._encode_matrix(np.where(
                    inside, self._bytes[data[np.minimum(begins[rows, None] + columns, len(data) - 1)]], np.int32(-1)))
                left = ids >= 0
                parts.append(ids[left])
                owners.append(np.repeat(rows, left.sum(1)))
            low, high = high, 2 * high
        order = np.argsort(np.concatenate(owners), kind="stable")
        ids = np.concatenate(parts)[order]
        first = np.cumsum(sizes) - sizes
        counts = sizes[piece]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return ids[_ragged(first[piece], counts)], bounds[np.searchsorted(starts, offsets)]

    def expand(self, ids: np.ndarray, bounds: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Replace each id by its string; returns the bytes and the bounds of each text in them."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        table, begins = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes
        stops = np.concatenate([[0], np.cumsum(sizes[ids])])
        return table[_ragged(begins[ids], sizes[ids])], stops[bounds]

    @cached_property
    def tokens(self) -> list[bytes]:
        """Bytes of each id."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens

    @cached_property
    def numerals(self) -> list[bytes]:
        """Decimal form of each id with a comma."""
        return [b"%d," % k for k in range(len(self.tokens))]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, and the offsets that bound each."""
        return self.expand(ids, bounds, self.tokens)


def add_token_ids(docs: DataFrame, tokenizer: ByteBpe, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids of ``text`` (array<int>)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found)) for found, bounds in (
            shared.value.encode(data, offsets) for _, data, offsets in blocks(texts, BLOCK_BYTES))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>")(F.col(text).cast("string")))


def add_decoded_text(docs: DataFrame, tokenizer: ByteBpe, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the bytes that ``ids`` stand for (binary)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        bounds = lists.offsets.to_numpy().astype(np.int64)
        data, stops = shared.value.decode(lists.flatten().to_numpy(), bounds - bounds[0])
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data)])

    return docs.withColumn(text, F.arrow_udf(decode, "binary")(F.col(ids)))


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = ByteBpe.from_file(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    shared = spark.sparkContext.broadcast(tokenizer)
    digest = lambda data, stops, tail: [hashlib.sha256(data[a:max(a, b - tail)]).hexdigest() for a, b in zip(stops[:-1], stops[1:], strict=True)]

    def measure(texts: pa.Array) -> pa.Array:
        bpe, columns = shared.value, ([], [], [])
        for _, data, offsets in blocks(texts, BLOCK_BYTES):
            ids, bounds = bpe.encode(data, offsets)
            columns[0].extend(np.diff(bounds))
            columns[1].extend(digest(*bpe.expand(ids, bounds, bpe.numerals), 1))
            columns[2].extend(digest(*bpe.decode(ids, bounds), 0))
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    measured = F.arrow_udf(measure, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
