"""Passages that repeat anywhere in a corpus, found by sorting suffixes.

Every string of ``length`` bytes that also starts somewhere else is removed. Not
all suffixes need sorting: each such window has an anchor, the place of its
smallest hash, and equal windows have equal anchors. Anchors whose surroundings
occur once are dropped early. The suffixes at the others are sorted in runs,
front-coded (each keeps only what differs from the one before) and exchanged. A
tournament tree merges the runs; it knows how long a prefix every candidate shares
with the last winner, so no known prefix is compared again. In the merged order
the longest matches stand side by side, and the text before the anchors settles
which windows repeat. Texts that are equal as a whole go through once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

GRAM = 16
#: Suffixes in one sorted run, and in one merged part, about.
RUN, PART = 50_000, 20_000
#: Neighbours an anchor is compared with before its open windows are looked up.
NEIGHBOURS = 16


def anchors(text: bytes, length: int) -> np.ndarray:
    """Rows (anchor, first window, last window) for all windows of a text."""
    if len(text) < length:
        return np.empty((0, 3), np.int64)
    h = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        h = h[:-step] | (h[step:] << np.uint64(8 * step))
    h = (h[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    places, width = np.arange(len(h), dtype=np.uint64), length - GRAM + 1
    ranked = (h & np.uint64(0xFFFFFFFF00000000)) | places
    # Sliding minimum from running minima of blocks, forwards and backwards.
    padded = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(h)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(text) - length + 1
    least = np.minimum(back[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return np.column_stack([least[starts].astype(np.int64), starts, np.r_[starts[1:], windows] - 1])


def _prints(text: Column, length: int) -> Column:
    """Fingerprints of half a window from each anchor on, and up to it: any window
    around an anchor contains one of the two."""
    half = length // 2

    @F.pandas_udf("array<struct<print:long,anchor:int>>")
    def made(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for text in texts:
                data, found = (text or "").encode("utf-8", "surrogatepass"), []
                for at, first, last in anchors(data, length).tolist():
                    if at - last <= half and at + half <= len(data):
                        found.append({"print": xxhash.xxh3_64_intdigest(data[at : at + half]) - (1 << 63), "anchor": at})
                    if at - first > half:
                        before = data[at + GRAM - half : at + GRAM]
                        found.append({"print": xxhash.xxh3_64_intdigest(before, 1) - (1 << 63), "anchor": at})
                rows.append(found)
            yield pd.Series(rows)

    return made(text)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes needn't be compared."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> tuple[bytes, bytes]:
    """Shared prefix and rest length of each string, and all rests."""
    before, sizes, rests = b"", [], []
    for s in strings:
        known = shared_prefix(before, s)
        sizes.append((known, len(s) - known))
        rests.append(s[known:])
        before = s
    return np.array(sizes, np.int32).tobytes(), b"".join(rests)


def decoded(sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Each string with the length of the prefix it shares with the one before."""
    before, at = b"", 0
    for known, size in np.frombuffer(sizes, np.int32).reshape(-1, 2).tolist():
        before = before[:known] + rests[at : at + size]
        at += size
        yield known, before


def merged(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (shared prefix with the one before, string, value).

    The tree holds the losers of a tournament. Each contestant carries the length
    of the prefix it shares with the last winner: the one that shares more is the
    smaller one, and only at equal lengths are further bytes compared.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    heads = [head and (0, *head[1:]) for head in heads]
    losers = [0] * size

    def play(i: int, j: int) -> tuple[int, int]:
        """Winner and loser."""
        a, b = heads[i], heads[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if a[0] != b[0]:
            return (i, j) if a[0] > b[0] else (j, i)
        known = shared_prefix(a[1], b[1], a[0])
        first, second = (i, j) if a[1][known : known + 1] <= b[1][known : known + 1] else (j, i)
        heads[second] = (known, *heads[second][1:])
        return first, second

    def start(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1) if size > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


@dataclass
class _Suffix:
    text: tuple[int, int]
    at: int
    first: int
    last: int
    before: bytes
    after: bytes


def repeated_windows(group: list[_Suffix], shared: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """(text, first byte, end) of the windows around each anchor that occur elsewhere.

    ``group`` is in order of the suffixes; ``shared[i]`` is what suffix i shares with
    the one before it.
    """
    # The longest match to the left that an anchor has at all stands beside it in the order of what comes before.
    order = sorted(range(len(group)), key=lambda i: group[i].before)
    most = [0] * len(group)
    for i, j in zip(order, order[1:]):
        both = shared_prefix(group[i].before, group[j].before)
        most[i], most[j] = max(most[i], both), max(most[j], both)
    still_open: dict[int, list[int]] = {}
    for i, x in enumerate(group):
        # A window that begins n bytes before the anchor needs n equal bytes there and length - n from there on.
        limit, reached = min(most[i], x.at - x.first), x.at - x.last - 1
        down, up = i, i + 1
        below, above = (shared[i] if i else 0), (shared[up] if up < len(group) else 0)
        for _ in range(NEIGHBOURS):
            right = max(below, above)
            if reached >= limit or length - right > limit or not right:
                break
            if below >= above:
                down -= 1
                y, below = group[down], (min(below, shared[down]) if down else 0)
            else:
                y, up = group[up], up + 1
                above = min(above, shared[up]) if up < len(group) else 0
            left = min(shared_prefix(x.before, y.before), x.at - x.first)
            nearest = max(length - right, reached + 1)
            if left >= nearest:
                yield x.text, x.at - left, x.at - nearest + length
                reached = left
        else:
            for n in range(max(reached + 1, length - max(below, above)), limit + 1):
                still_open.setdefault(n, []).append(i)
    # What many neighbours left open is looked up among all windows that begin as far before their anchor.
    for n, asking in still_open.items():
        windows = [
            x.before[:n][::-1] + x.after[: length - n] if x.at - x.last <= n <= x.at - x.first else None for x in group
        ]
        seen = Counter(windows)
        for i in asking:
            if seen[windows[i]] > 1:
                yield group[i].text, group[i].at - n, group[i].at - n + length


def _runs(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at the chosen anchors of each text."""

    def written(found: list[tuple]) -> pd.DataFrame:
        made, by_part = [], {}
        for suffix in found:
            by_part.setdefault(suffix[0], []).append(suffix[1:])
        for part, own in by_part.items():
            own.sort(key=lambda s: s[0])
            places = np.array([s[2] for s in own], np.int64).tobytes()
            made.append((part, places, *front_coded([s[0] for s in own]), *front_coded([s[1] for s in own])))
        return pd.DataFrame(made, columns=["part", "places", "sizes", "rests", "before_sizes", "before_rests"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for key, key2, text, chosen in zip(*(batch[c] for c in ("key", "key2", "text", "chosen")), strict=True):
                data, chosen = text.encode("utf-8", "surrogatepass"), set(chosen.tolist())
                for at, first, last in anchors(data, length).tolist():
                    if at in chosen:
                        part = xxhash.xxh3_64_intdigest(data[at : at + GRAM]) % parts
                        found.append((part, data[at : at + length], data[max(0, at - length) : at][::-1], (key, key2, at, first, last)))
                    if len(found) >= RUN:
                        yield written(found)
                        found = []
        if found:
            yield written(found)

    schema = "part int, places binary, sizes binary, rests binary, before_sizes binary, before_rests binary"
    return rows.select("key", "key2", "text", "chosen").mapInPandas(sort, schema)


def _merge(runs: DataFrame, length: int) -> DataFrame:
    """``key``, ``key2``, ``start`` and ``end`` of bytes in repeated windows."""

    def suffixes(run) -> Iterator[tuple[int, bytes, object]]:
        places = np.frombuffer(run.places, np.int64).reshape(-1, 5).tolist()
        strings, lefts = decoded(run.sizes, run.rests), decoded(run.before_sizes, run.before_rests)
        for (key, key2, *place), (known, string), (_, left) in zip(places, strings, lefts, strict=True):
            yield known, string, _Suffix((key, key2), *place, left, string)

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        found, group, shared = [], [], []
        for known, _, suffix in merged([suffixes(run) for run in part.itertuples()]):
            if known < GRAM and group:
                found += repeated_windows(group, shared, length)
                group, shared = [], []
            group.append(suffix)
            shared.append(known)
        if group:
            found += repeated_windows(group, shared, length)
        return pd.DataFrame([(*text, *span) for text, *span in found], columns=["key", "key2", "start", "end"])

    return runs.groupBy("part").applyInPandas(merge, "key long, key2 long, start long, end long")


def _cut(text: Column, spans: Column) -> Column:
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, all_spans in batches:
            rows = []
            for text, spans in zip(texts, all_spans, strict=True):
                data, kept, at, runs = text.encode("utf-8", "surrogatepass"), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((kept, len(data) - len(kept), runs))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def without_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """Add ``n_removed`` (bytes), ``n_spans`` (removed runs) and ``kept``, the bytes that
    remain, null where that is the whole text.

    Windows are judged on the input, so of a repeated passage no copy stays. Repeated
    rows are copies too. A null text counts as empty. ``length`` is at least 32; a cut can
    split a character of several bytes, hence bytes. Added names replace existing columns.
    """
    added = ["n_removed", "n_spans", "kept"]
    # Two independent hashes tell texts apart at any number of documents.
    key = [F.xxhash64(text, F.octet_length(text)).alias("key"), F.xxhash64(F.lit(1), text).alias("key2")]
    keys = ["key", "key2"]
    long = docs.where(F.octet_length(text) >= length).select(*key, F.col(text).alias("text"))
    prints = stored(long.select(*keys, F.explode(_prints(F.col("text"), length)).alias("p")).select(*keys, "p.*"))
    place = F.xxhash64("key", "anchor")
    repeated = prints.groupBy("print").agg((F.min(place) != F.max(place)).alias("twice")).where("twice").select("print")
    chosen = stored(
        prints.join(repeated, "print", "left_semi").groupBy(*keys).agg(F.collect_set("anchor").alias("chosen"))
    )
    copies = long.groupBy(*keys).agg(F.count("*").alias("copies"))
    # One text for each key, with its anchors.
    texts = stored(long.join(chosen, keys).groupBy(*keys).agg(F.first("text").alias("text"), F.first("chosen").alias("chosen")))
    parts = max(1, (chosen.agg(F.sum(F.size("chosen"))).first()[0] or 0) // PART)
    spans = (
        _merge(_runs(texts, length, parts), length)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    cut = texts.select(*keys, "text").join(spans, keys).select(*keys, _cut(F.col("text"), F.col("spans")).alias("cut"))
    found = copies.join(cut, keys, "left").where("copies > 1 or cut is not null").toDF("_key", "_key2", "copies", "cut")
    whole, is_long = F.col("copies") > 1, F.octet_length(text) >= length
    return (
        docs.drop(*added)
        .withColumns({f"_text_{name}": F.when(is_long, value) for name, value in zip(keys, key, strict=True)})
        .join(found, (F.col("_text_key") == F.col("_key")) & (F.col("_text_key2") == F.col("_key2")), "left")
        .withColumns(
            {
                "n_removed": F.when(whole, F.octet_length(text)).otherwise(F.coalesce("cut.n_removed", F.lit(0))).cast("long"),
                "n_spans": F.when(whole, 1).otherwise(F.coalesce("cut.n_spans", F.lit(0))).cast("long"),
                "kept": F.when(whole, F.lit(b"")).otherwise(F.col("cut.kept")),
            }
        )
        .drop("_text_key", "_text_key2", "_key", "_key2", "copies", "cut")
    )
