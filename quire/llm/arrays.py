"""NumPy helpers for tasks that work on batches of texts as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x + np.uint64((int(seed) * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(seed: int = 0) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return mix(np.arange(256, dtype=np.uint64), seed + 1)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums modulo 2**64, one longer than ``values``; see :func:`span_hash`."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(len(values), _BASE), dtype=np.uint64, out=out[1:])
    return out


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a text's bytes."""
    return running_sums(byte_codes()[data])


def inverse_powers(n: int) -> np.ndarray:
    """Factors that make a span's hash independent of its place; callers with many spans compute them once."""
    return _powers(n, pow(_BASE, -1, 2**64))


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, inverse: np.ndarray | None = None) -> np.ndarray:
    """Hash of the values from ``start`` to ``end``; equal spans have equal hashes wherever they stand."""
    inverse = inverse_powers(len(sums)) if inverse is None else inverse
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def slices(texts: Sequence[bytes] | Sequence[str], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encoded(texts: pd.Series) -> list[bytes]:
    """UTF-8 bytes of every text, none for null."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """Label the connected parts of a symmetric boolean matrix by their first member."""
    label = np.arange(len(linked))
    done = linked.sum(axis=1) <= linked.diagonal()
    for i in range(len(linked)):
        if not done[i]:
            part = np.zeros(len(linked), dtype=bool)
            part[i] = True
            fresh = part.copy()
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & ~part
                part |= fresh
            label[part] = i
            done |= part
    return label


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut batches of a partition sorted by ``keys`` so that no group is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut or (held and not (held[0][keys].iloc[0] == batch[keys].iloc[0]).all()):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
