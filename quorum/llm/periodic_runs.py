"""Finding and collapsing stretches of text that repeat with a fixed period.

A run is a stretch of consecutive words that repeats with a smallest period
``q`` at least four times over, and that no neighbouring word extends. Runs of
all periods are found at once, by scales: at scale ``B``, a power of two, the
words are cut into blocks of ``B``. Every run with a period between about
``2 B / 3`` and ``4 B / 3`` holds a whole block that occurs again one period
later. So each block is convolved with the words that follow it: the sum of
squared differences at a distance is zero exactly where the block occurs. The
sums are taken modulo a prime by a number-theoretic transform, without
rounding. Each distance found is a seed, which is extended word by word to both
sides; that also drops a sum which is zero only modulo the prime.

All texts of a batch are searched as one sequence in which no two texts have a
word in common, so no run crosses a border.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run is at least this many times as long as its period, and this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
# Words searched at once, but for a text that has more.
BATCH_WORDS = 1 << 19
# A prime with roots of unity for transforms of up to 2^23 values, and a generator.
PRIME, _GENERATOR = 998244353, 3
_MAX_BLOCK = 1 << 22

RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(_GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.ones(max(1, size // 2), np.uint64)
    step, done = pow(root, -1, PRIME) if inverse else root, 1
    while done < len(powers):
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(step, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return powers


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row; the inverse is not divided
    by the length. Rows are powers of two long."""
    rows, size = values.shape
    p = np.uint64(PRIME)
    out = values.reshape(rows, size, 1)
    half = size
    while half > 1:  # combine the transforms of even and odd positions, shortest first
        half //= 2
        even, odd = out[:, :half], out[:, half:]
        span = out.shape[2]
        odd = odd * _roots(2 * span, inverse) % p
        out = np.concatenate([(even + odd) % p, (even + p - odd) % p], axis=2)
    return out.reshape(rows, size)


def occurrences(words: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block's start and a distance in ``[low, high]``, at most
    ``size`` apart, at which the block of ``size`` words seems to occur again."""
    p = np.uint64(PRIME)
    at = starts[:, None] + np.arange(2 * size) + low
    window = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], 0)
    block = words[starts[:, None] + np.arange(size)]
    reversed_block = np.zeros_like(window)
    reversed_block[:, 0], reversed_block[:, size + 1 :] = block[:, 0], block[:, :0:-1]
    product = transform(transform(window) * transform(reversed_block) % p, inverse=True)
    product = product * np.uint64(pow(2 * size, -1, PRIME)) % p
    squares = np.cumsum(window * window % p, axis=1, dtype=np.uint64)
    own = (block * block % p).sum(axis=1, dtype=np.uint64)[:, None]
    n = high - low + 1
    before = np.concatenate([np.zeros((len(starts), 1), np.uint64), squares[:, : n - 1]], axis=1)
    differences = (own + squares[:, size - 1 : size - 1 + n] - before) % p + 2 * (p - product[:, :n])
    row, distance = np.nonzero(differences % p == 0)
    return starts[row], distance + low


def _reach(same: np.ndarray) -> int:
    """How many values are true before the first that is not."""
    return len(same) if same.all() else int(same.argmin())


def _extend(words: np.ndarray, seed: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``seed`` that repeats with ``period``."""
    end, step = seed, 64
    while True:
        n = min(step, len(words) - period - end)
        reached = _reach(words[end : end + n] == words[end + period : end + period + n])
        end += reached
        if reached < n or n < step:
            break
        step *= 2
    start, step = seed, 64
    while True:
        n = min(step, start)
        reached = _reach((words[start - n : start] == words[start - n + period : start + period])[::-1])
        start -= reached
        if reached < n or n < step:
            break
        step *= 2
    return start, end + period


def find_runs(words: np.ndarray, longest: int, max_block: int = _MAX_BLOCK) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` in a sequence of word numbers below
    ``PRIME``, by start. No run is longer than ``longest``."""
    words = words.astype(np.uint64)
    n = len(words)
    # How far off the next occurrence of each word is. A block can occur again
    # only if all its words do.
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n + 1)
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    found: dict[tuple[int, int], int] = {}
    # The end and period of a run around each word, of those found at smaller scales.
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    scale = 2
    while (2 * scale - 1) // 3 * MIN_REPEATS <= longest and scale <= n:
        low, high = max(1, -(-(2 * scale - 1) // 3)), min((4 * scale - 2) // 3, longest // MIN_REPEATS)
        size = min(scale, max_block)
        blocks = np.arange(0, n - size + 1, size)
        repeats = gap[: len(blocks) * size].reshape(-1, size).max(axis=1) <= high
        # Deep inside a known run a block only occurs at multiples of its period.
        blocks = blocks[repeats & ((run_end[blocks] < blocks + high + size) | (run_period[blocks] > size))]
        new: set[tuple[int, int]] = set()
        at_once = max(1, BATCH_WORDS // (2 * size))
        for first in range(low, high + 1, size):
            last = min(high, first + size - 1)
            seen: dict[int, int] = {}  # by period, the end of its last stretch
            for i in range(0, len(blocks), at_once):
                starts, distances = occurrences(words, blocks[i : i + at_once], size, first, last)
                known = (run_end[starts] >= starts + distances + size) & (distances % run_period[starts] == 0)
                starts, distances = starts[~known], distances[~known]
                for seed, period in zip(starts.tolist(), distances.tolist(), strict=True):
                    if seed + period < seen.get(period, 0):
                        continue
                    start, end = _extend(words, seed, period)
                    seen[period] = max(end, seen.get(period, 0))
                    if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
                        # A stretch is found at multiples of its period too.
                        found[start, end] = min(period, found.get((start, end), period))
                        new.add((start, end))
        for start, end in new:
            inside = slice(start, end)
            run_period[inside] = np.where(run_end[inside] < end, found[start, end], run_period[inside])
            run_end[inside] = np.maximum(run_end[inside], end)
        scale *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _keep(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay: those in no run, or in its first period only."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:n]) == 0


def _search(texts: list[bytes | None]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Per text its runs and its words without the repeats."""
    split = [(text or b"").split() for text in texts]  # bytes split at ASCII whitespace only
    begins = np.concatenate([[0], np.cumsum([len(words) for words in split])])
    numbers = np.empty(begins[-1], np.int64)
    used = 1
    for words, at in zip(split, begins.tolist()):
        known: dict[bytes, int] = {}
        numbers[at : at + len(words)] = [known.setdefault(w, used + len(known)) for w in words]
        used += len(known)
    own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    longest = int(np.diff(begins).max(initial=0))
    if longest >= MIN_WORDS:
        for start, length, period in find_runs(numbers, longest):
            text = int(np.searchsorted(begins, start, side="right")) - 1
            own[text].append((start - int(begins[text]), length, period))
    for words, runs in zip(split, own):
        kept = [w for w, k in zip(words, _keep(len(words), runs).tolist()) if k] if runs else words
        yield runs, b" ".join(kept)


def _batches(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in pieces of at most ``BATCH_WORDS`` words, or of one text."""
    start = total = 0
    for i, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        most = size // 2 + 1
        if total and total + most > BATCH_WORDS:
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += most
    if start < len(texts):
        yield texts.slice(start)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, its ``runs`` as ``(start, length,
    period)`` in words, by start and period, and ``collapsed``, its words joined
    by single spaces, of every run only the first period.

    Words are runs of non-whitespace and are compared exactly. A null, blank or
    short text has no runs. Repeated rows come back as often as they are there;
    an empty table gives an empty result. Other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            done = 0
            for texts in _batches(batch.column("text").cast(pa.large_binary())):
                runs, collapsed = zip(*_search(texts.to_pylist()))
                rows = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
                ids = batch.column("doc_id").slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(rows, pa.list_(run)), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs array<{RUN_TYPE}>, collapsed string")


def strongest_run(runs: str = "runs"):
    """The run that repeats most often, the first of equals; null without runs."""
    more = "r.length * best.period > best.length * r.period"
    return F.expr(f"aggregate({runs}, get({runs}, 0), (best, r) -> if({more}, r, best))")
