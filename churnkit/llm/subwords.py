"""Encode and decode text with a SentencePiece BPE model, in linear time.

Byte-pair encoding has a useful property: the encoding of a text's prefix ends
with exactly one possible token, and what comes before that token is itself the
encoding of a shorter prefix.  So one table with the last token of every prefix
determines the whole encoding.  The table is filled from left to right: an
Aho-Corasick automaton finds the vocabulary entries that end at each position,
and the right one is the one whose neighbour on the left (the last token of the
shorter prefix) would not have merged with it differently.  The ids are then read
backwards from the end.

Texts are cut wherever two neighbouring bytes occur side by side in no vocabulary
entry (before a space or a comma, say), since no token can span such a place, and
every distinct part of a batch is encoded once.

Null and empty texts have no tokens but the end id.  Characters outside the
vocabulary become byte tokens.  Texts of any length are encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnkit.llm.text_arrays import pieces_of, utf8_bytes

SPACE = "▁"
NEVER = float("inf")


class PieceModel:
    """The vocabulary of a SentencePiece BPE model and the prefix-table encoder.

    ``cache_words`` bounds how many encoded words are remembered.
    """

    def __init__(self, model: bytes, cache_words: int = 300_000):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only models that don't rewrite the text before encoding are supported")
        self.leading_space = norm.add_dummy_prefix
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte tokens are supported")
        kinds = proto.SentencePiece
        self.end_id = proto.trainer_spec.eos_id
        self.pieces = [p.piece for p in proto.pieces]
        self.ids, self.order, self.byte_ids = {}, {}, [0] * 256
        surfaces = []
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True  # never cut inside a character
        for i, p in enumerate(proto.pieces):
            surfaces.append(p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"")
            if p.type == kinds.NORMAL:
                self.ids[p.piece] = i
                self.order[p.piece] = -p.score
                plain = np.frombuffer(surfaces[-1], np.uint8)
                self.joined[plain[:-1], plain[1:]] = True
            elif p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
            elif p.type == kinds.UNKNOWN:
                surfaces[-1] = proto.trainer_spec.unk_surface.encode()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.starts_with_space = np.array([p.startswith(SPACE) for p in self.pieces])
        self.is_byte = np.zeros(len(surfaces), bool)
        self.is_byte[self.byte_ids] = True
        self.byte_value = np.zeros(len(surfaces), np.uint8)
        self.byte_value[self.byte_ids] = np.arange(256)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.left, self.right, self.fits = {}, {}, {}
        self.words: dict[bytes, bytes] = {}
        self.cache_words = cache_words

    def merges(self, piece: str) -> tuple[list, list]:
        """The symbols that stand at the left and right edge of a piece while it
        is being merged, each with the time of the merge that ends it."""
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            when, i = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if when == NEVER:
                break
            if i == 0:
                left.append((parts[0], when))
            if i == len(parts) - 2:
                right.append((parts[-1], when))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        left.append((parts[0], NEVER))
        right.append((parts[-1], NEVER))
        return left, right

    def compatible(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when they stand side by side."""
        key = (a, b)
        known = self.fits.get(key)
        if known is None:
            if len(self.fits) > self.cache_words:
                self.fits.clear()
            known = self.fits[key] = self.stay_apart(a, b)
        return known

    def stay_apart(self, a: str, b: str) -> bool:
        if a[-1] == b[0] == SPACE:
            return self.merges_to(a + b, [a, b])
        for piece in (a, b):
            if piece not in self.left:
                self.left[piece], self.right[piece] = self.merges(piece)
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                when = self.order.get(x + y, NEVER)
                if when < x_ends and when <= y_ends and when != NEVER:
                    return False
        return True

    def merges_to(self, text: str, expected: list[str]) -> bool:
        parts = list(text)
        while len(parts) > 1:
            when, i = min((self.order.get(x + y, NEVER), i) for i, (x, y) in enumerate(zip(parts, parts[1:], strict=False)))
            if when == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected

    def encode_part(self, part: str) -> list[int]:
        """Ids of one part of a text.  ``last[i]`` is the token that ends at
        character i; the entry after the end stands for the start."""
        part = part.replace(" ", SPACE)
        last: list[str | None] = [None] * (len(part) + 1)
        done, fits = -1, self.fits.get
        for end, piece in self.automaton.iter(part):
            if end != done:
                before = last[end - len(piece)]
                if before is None or fits((before, piece)) or self.compatible(before, piece):
                    last[end] = piece
                    done = end
        out, at = [], len(part) - 1
        while at >= 0:
            piece = last[at]
            if piece is None:
                out.extend(self.byte_ids[x] for x in reversed(part[at].encode()))
                at -= 1
            else:
                out.append(self.ids[piece])
                at -= len(piece)
        return out[::-1]

    def encode(self, texts: pa.Array, end: bool = True) -> pa.Array:
        """A list of ids for every text, with the end id if ``end``."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        if self.leading_space:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = utf8_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        if len(data) == 0:
            values, ends = np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        else:
            words = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
            ).dictionary_encode()
            encoded = [self.remembered(w) for w in words.dictionary.to_pylist()]
            sizes = np.fromiter((len(x) // 4 for x in encoded), np.int64, len(encoded))
            lists = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(sizes)], pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            indices = np.asarray(words.indices)
            values = np.asarray(lists.take(words.indices).flatten())
            ends = np.r_[0, np.cumsum(sizes[indices])][np.searchsorted(cuts, offsets[1:])]
        if end:
            values = np.insert(values, ends, self.end_id)
            ends = ends + np.arange(1, len(ends) + 1)
        return pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(values.astype(np.int32)))

    def remembered(self, word: bytes) -> bytes:
        known = self.words.get(word)
        if known is None:
            known = np.array(self.encode_part(word.decode()), np.int32).tobytes()
            if len(self.words) >= self.cache_words:
                self.words.clear()
            self.words[word] = known
        return known

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids.  Bytes that form no character become
        U+FFFD; control ids leave nothing."""
        ids = ids.cast(pa.large_list(pa.int32()))
        flat = np.asarray(ids.flatten())
        ends = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)))]
        surface = self.surfaces.take(pa.array(flat))
        data, at = np.empty(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
        if len(flat) and surface.buffers()[2] is not None:
            at = np.frombuffer(surface.buffers()[1], np.int64)[: len(flat) + 1]
            data = np.frombuffer(surface.buffers()[2], np.uint8)[: at[-1]]
        fallback = self.is_byte[flat]
        shown = np.flatnonzero(fallback | (np.diff(at) > 0))
        first = np.searchsorted(shown, ends[:-1])
        first = np.r_[shown, len(flat)][first]
        has_space = self.leading_space & (first < ends[1:]) & np.r_[self.starts_with_space[flat], False][first]
        if fallback.any():
            data = np.insert(data, at[:-1][fallback], self.byte_value[flat[fallback]])
            at = at + np.r_[0, np.cumsum(fallback)]
        raw, bounds = data.tobytes(), at[ends]
        return pa.array([decoded(raw[a:b]) for a, b in zip(bounds[:-1] + has_space, bounds[1:], strict=True)], pa.string())


def decoded(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return "".join(raw_characters(raw))


def raw_characters(raw: bytes) -> Iterator[str]:
    """Characters of UTF-8 text; each byte that starts none is one U+FFFD."""
    at = 0
    while at < len(raw):
        size = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
        try:
            yield raw[at : at + size].decode()
            at += size
        except UnicodeDecodeError:
            yield "�"
            at += 1


@lru_cache(maxsize=2)
def loaded(model: bytes) -> PieceModel:
    """The model of this Python worker, built once."""
    return PieceModel(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_column(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` (array of int) that holds the tokens of
    ``text`` and the end id.  An existing column of that name is replaced."""
    kept = [c for c in docs.columns if c != ids]
    docs = docs.select(*[f"`{c}`" for c in kept])
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), True))])

    def encode(batches):
        pieces = loaded(model)
        for batch in batches:
            for part in pieces_of(batch, text):
                column = pieces.encode(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*kept, ids])

    return docs.mapInArrow(encode, schema)


def decode_column(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a column ``text`` that holds the text of ``ids``.  An
    existing column of that name is replaced."""
    kept = [c for c in docs.columns if c != text]
    docs = docs.select(*[f"`{c}`" for c in kept])
    schema = T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())])

    def decode(batches):
        pieces = loaded(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces.decode(part.column(ids))], names=[*kept, text])

    return docs.mapInArrow(decode, schema)
