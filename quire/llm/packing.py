"""Packing of documents into training sequences of several permitted lengths.

The longest unplaced piece opens a sequence.  For every permitted length that
holds it, the sequence is filled with the longest pieces that still fit (best
fit), and the length that costs least per token is opened.  In the end each
sequence shrinks to the smallest permitted length that holds its contents.
Pieces are dealt to tasks by a hash of their id; each task packs its own.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence besides its positions, in positions.
OVERHEAD = 16
PIECES_PER_TASK = 20_000
CACHED_WORDS = 500_000

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r" (?:\s|$)")


def token_count(ranks: bytes, text: Column) -> Column:
    """Number of byte-pair tokens of a text under a vocabulary of ranks; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens={})
        size = lambda part: len(coder.encode_ordinary(part))

        class Counts(dict):
            """Tokens of a word with the space before it."""

            def __missing__(self, word: str) -> int:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                self[word] = n = size(" " + word)
                return n

        known = Counts()

        def tokens(t: str | None) -> int:
            # tokens never cross a space unless more white space follows it
            if not isinstance(t, str):
                return 0
            if SPACE_RUN.search(t):
                return size(t)
            head, *words = t.split(" ")
            return size(head) + sum(map(known.__getitem__, words))

        for texts in batches:
            yield pd.Series([tokens(t) for t in texts], dtype="int64")

    return count.asNondeterministic()(text)  # keeps the optimiser from running it twice


def _fill(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """Sizes chosen for ``room``, each the longest that still fits; ``sizes`` is sorted."""
    chosen: list[int] = []
    at = bisect_right(sizes, room)
    while room > 0 and at > 0:
        size = sizes[at - 1]
        n = min(left[size], room // size)
        chosen += [size] * n
        room -= n * size
        at = bisect_right(sizes, room, 0, at - 1)
    return chosen


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Pack items of the given sizes (each at most the longest length): (length, item positions)."""
    lengths = tuple(sorted(lengths))
    waiting: dict[int, list[int]] = {}
    for i, size in enumerate(sizes.tolist()):
        waiting.setdefault(size, []).append(i)
    left = {s: len(items) for s, items in waiting.items()}
    order = sorted(left)
    out = []

    def take(size: int) -> int:
        left[size] -= 1
        if not left[size]:
            del left[size]
            order.pop(bisect_right(order, size) - 1)
        return waiting[size].pop()

    while order:
        largest = order[-1]
        items = [take(largest)]
        options = []
        for length in lengths:
            if length >= largest:
                more = _fill(length - largest, order, left)
                options.append(((length + OVERHEAD) / (largest + sum(more)), length, more))
        _, _, more = min(options)
        items += [take(size) for size in more]
        used = largest + sum(more)
        out.append((next(length for length in lengths if length >= used), items))
    return out


def pack_documents(
    docs: DataFrame, n_tokens: Column, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id"
) -> DataFrame:
    """Assign all tokens of all documents to sequences.

    One row per sequence: ``sequence`` (id), ``length`` (permitted length),
    ``n_tokens`` (filled positions) and ``pieces``, the document, first token
    and token count of each part in order.  A document longer than the
    longest length is cut into pieces.  Documents without tokens are in no
    sequence; repeated rows are packed as often as they come in.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    longest = max(lengths)
    counted = docs.select(F.col(id_col).alias("doc_id"), n_tokens.alias("n"))
    pieces = (
        counted.filter("n > 0")
        .select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(longest).cast("long"))).alias("first_token"))
        .select("doc_id", "first_token", F.least(F.col("n") - F.col("first_token"), F.lit(longest)).alias("size"))
        .checkpoint()
    )
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    id_type = pieces.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values(["size", "doc_id", "first_token"], ignore_index=True)
        task = TaskContext.get().partitionId()
        ids, first, size = rows["doc_id"].tolist(), rows["first_token"].tolist(), rows["size"].tolist()
        packed = pack(rows["size"].to_numpy(), lengths)
        yield pd.DataFrame(
            {
                "sequence": [f"{task}-{i}" for i in range(len(packed))],
                "length": [length for length, _ in packed],
                "n_tokens": [sum(size[j] for j in items) for _, items in packed],
                "pieces": [
                    [{"doc_id": ids[j], "first_token": first[j], "n_tokens": size[j]} for j in items] for _, items in packed
                ],
            }
        )

    schema = f"sequence string, length int, n_tokens long, pieces array<struct<doc_id:{id_type},first_token:long,n_tokens:long>>"
    return pieces.repartition(tasks, "doc_id", "first_token").mapInPandas(run, schema)


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by their token counts under the vocabulary in ``tokenizer_dir`` (default TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return pack_documents(docs, token_count(ranks, F.col("text")))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences for all documents."""
    return packed_sequences(spark, spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
