"""Encoding and decoding with the pieces of a SentencePiece byte-pair model.

Encoding is a shortest path through a weighted finite-state transducer.  The
model compiles into three parts: the normaliser (white space becomes a visible
mark, one more goes in front), an arc for every piece, and arcs that spell
unknown characters as bytes.  Weights are tropical: a path costs one per
piece, and infinity where two neighbouring pieces would not have stayed apart
under the model's merges.  Exactly one finite path remains, the model's own
encoding.  As no piece has white space after other characters, a text is
composed word by word, and the paths of words seen before are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from quire.llm.arrays import SLICE_BYTES, inverse_powers, mix, running_sums, slices, span_hash

MARK = "▁"
KEPT_WORDS = 200_000
SIDE_BY_SIDE = 50_000
LONG_WORD = 40
_RUNS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def _words(text: str) -> list[str]:
    """Words of a text, each without the white space mark before it."""
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " ":
        return [run[1:] for run in _RUNS.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


def _codes(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64))


def _piece_hashes(pieces: list[str]) -> np.ndarray:
    ends = np.cumsum(list(map(len, pieces)))
    return span_hash(running_sums(_codes("".join(pieces))), np.r_[0, ends[:-1]], ends)


class PieceTransducer:
    """A byte-pair model compiled for encoding and decoding."""

    def __init__(self, scores: dict[str, tuple[float, int]], spelled: list[bytes], byte_ids: list[int]) -> None:
        self.scores = scores  # piece -> (score, id)
        self.spelled = spelled  # bytes that each id stands for
        self.byte_ids = byte_ids
        self.longest = max(map(len, scores))
        self.apart: dict[tuple[str, str], bool] = {}
        self.paths: dict[str, bytes] = {}
        self.names = [""] * len(spelled)
        for piece, (_, i) in scores.items():
            self.names[i] = piece
        self.sizes = np.array(list(map(len, self.names)))
        self.letters = {piece for piece in scores if len(piece) == 1}
        hashes = _piece_hashes(list(scores))
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([i for _, i in scores.values()])[order]

    def merged(self, text: str) -> list[str]:
        """Join neighbours with the best-scored union, leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            unions = [(-self.scores[u][0], i) for i, u in enumerate(map("".join, zip(parts, parts[1:]))) if u in self.scores]
            if not unions:
                return parts
            i = min(unions)[1]
            parts[i : i + 2] = ["".join(parts[i : i + 2])]

    def stay_apart(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self.apart:
            if len(self.apart) >= KEPT_WORDS:
                self.apart.clear()
            self.apart[key] = self.merged(left + right) == ([left, right] if left else [right])
        return self.apart[key]

    def path(self, word: str) -> list[str]:
        """Pieces on the only finite path for a word; unknown characters stand for themselves."""
        scores, longest = self.scores, self.longest
        last: dict[int, str] = {0: ""}  # by position, the piece that ends there on the only finite path
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = word[start:end]
                if (piece in scores or end - start == 1) and start in last and self.stay_apart(last[start], piece):
                    last[end] = piece
                    break
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def learn(self, words: set[str]) -> None:
        """Find the paths of many new words side by side, end position by end position."""
        if len(self.paths) >= KEPT_WORDS:  # make room here only: the words at hand need their paths until they are encoded
            self.paths = {w: self.paths[w] for w in words if w in self.paths}
        new = [w for w in words if w not in self.paths and len(w) < LONG_WORD and self.letters.issuperset(w)]
        new.sort(key=len, reverse=True)
        for first in range(0, len(new), SIDE_BY_SIDE):
            part = new[first : first + SIDE_BY_SIDE]
            size = np.array([len(w) + 1 for w in part])
            base = np.cumsum(size) - size
            sums = running_sums(_codes(MARK + MARK.join(part)))
            inverse = inverse_powers(len(sums))
            last = np.zeros((len(part), size[0] + 1), dtype=np.int64)
            for end in range(1, size[0] + 1):
                open_ = np.arange(np.searchsorted(-size, -end, side="right"))
                for length in range(1, min(end, self.longest) + 1):
                    at = base[open_] + end
                    value = span_hash(sums, at - length, at, inverse)
                    place = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                    hit = np.flatnonzero(self.hashes[place] == value)
                    piece = self.ids[place[hit]]
                    pairs, which = np.unique((last[open_[hit], end - length] << 32) | piece, return_inverse=True)
                    fine = np.array(
                        [self.stay_apart(self.names[p >> 32], self.names[p & 0xFFFFFFFF]) for p in pairs.tolist()], dtype=bool
                    )[which]
                    last[open_[hit[fine]], end] = piece[fine]
                    open_ = np.delete(open_, hit[fine])
                    if not len(open_):
                        break
            row, end, steps = np.arange(len(part)), size.copy(), []
            while end.any():
                steps.append(np.where(end > 0, last[row, end], -1))
                end = end - np.where(end > 0, self.sizes[steps[-1]], 0)
            ids = np.array(steps[::-1], dtype=np.int32).T
            for word, line, skip in zip(part, ids, (ids < 0).sum(axis=1).tolist()):
                self.paths[word] = line[skip:].tobytes()

    def word_ids(self, word: str) -> bytes:
        """Ids of a word with the mark before it, as packed 32-bit numbers."""
        known = self.paths.get(word)
        if known is None:
            ids: list[int] = []
            for piece in self.path(MARK + word):
                if piece in self.scores:
                    ids.append(self.scores[piece][1])
                else:
                    ids += [self.byte_ids[b] for b in piece.encode()]
            known = self.paths[word] = np.array(ids, dtype=np.int32).tobytes()
        return known

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        words: set[str] = set()
        for text in texts:
            words.update(_words(text))
        self.learn(words)
        return [np.frombuffer(b"".join(map(self.word_ids, _words(text))), dtype=np.int32) for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def compile_model(model: bytes) -> PieceTransducer:
    """Compile a serialised SentencePiece model of the byte-pair kind with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    if source.normalize(" A  b") != f"{MARK}{MARK}A{MARK}{MARK}b":
        raise ValueError("only models that change nothing but white space are supported")
    scores: dict[str, tuple[float, int]] = {}
    spelled, byte_ids = [], []
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            byte_ids.append(i)
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
            spelled.append(b"")
        else:
            scores[piece] = (source.get_score(i), i)
            spelled.append(piece.replace(MARK, " ").encode())
    # a character of one byte without a piece of its own is spelled by that byte
    for code in range(128):
        scores.setdefault(chr(code), (float("-inf"), byte_ids[code]))
    if len(byte_ids) != 256 or any(MARK in p.lstrip(MARK) for p in scores):
        raise ValueError("the model needs byte fallback, and pieces with white space at their start only")
    return PieceTransducer(scores, spelled, byte_ids)


def encode_text(model: bytes, text: Column) -> Column:
    """Piece ids of a text as array<int>; null for null, no ids for an empty text."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = compile_model(model)
        for texts in batches:
            known = texts[texts.notna()]
            ids = [i for a, b in slices(known.tolist()) for i in transducer.encode(known.iloc[a:b].tolist())]
            out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
            out[texts.notna()] = pd.Series(ids, index=known.index, dtype=object)
            yield out

    return encode.asNondeterministic()(text)  # keeps the optimiser from running it twice


def decode_text(model: bytes, ids: Column) -> Column:
    """Text of an array of piece ids; null for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = compile_model(model)
        for lists in batches:
            yield pd.Series([None if i is None else transducer.decode(i) for i in lists], dtype=object)

    return decode(ids)


def encode_and_decode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of every text, and ``decoded``, the text they decode to.

    Both are null for null texts; columns of these names are replaced.  One
    process and one compiled model per task serve both directions, and results
    leave it every few megabytes of text, so its memory doesn't grow with the
    number of rows.
    """
    docs = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compile_model(model)
        for batch in batches:
            texts = batch.column(text_col)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
            cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                known = texts.slice(a, b - a).to_pylist()
                found = transducer.encode([t or "" for t in known])
                ids = [None if t is None else i for t, i in zip(known, found)]
                decoded = [None if i is None else transducer.decode(i) for i in ids]
                added = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns, *added], names=[*batch.schema.names, "ids", "decoded"]
                )

    added = StructType().add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.mapInArrow(run, StructType(docs.schema.fields + added.fields))


def read_model(spark: SparkSession, path: str) -> bytes:
    """Bytes of a model file from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def piece_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text.

    The model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless
    ``model_path`` names another one.
    """
    model = read_model(spark, model_path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, model).select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("same_text")
    )
