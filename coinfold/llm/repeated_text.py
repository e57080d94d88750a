"""Removal of byte strings that occur more than once in a corpus, by sorting suffixes.

A position takes part only if its ``LENGTH``-byte window may repeat. Every
window names an anchor: the ``ANCHOR`` bytes in it with the smallest hash, the
first of equals. Equal windows have equal anchors at the same place, so only
runs of windows whose anchor occurs elsewhere are looked at again, and runs
with equal text are merged before they are sent anywhere.

What is left are anchors with different surroundings. Their texts after and
before the anchor are sorted deep-shallow: by multikey comparison of whole
words to a shallow depth, then by a blind trie for each group that still has a
common prefix. Two windows around an anchor are equal when the common prefixes
in both orders reach their ends.

A common passage can give one anchor any number of surroundings. Such an
anchor is lengthened until few share it: its windows are parted by how far they
begin before it, and every part is known by all bytes its windows have in common.

Which anchors repeat is kept in bit maps of fixed size. A wrongly set bit sends
a run that the exact comparison then refuses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import batches_of, read_corpus, stored, text_bytes

LENGTH = 200
ANCHOR = 24
SHALLOW = 16
CROWD = 1000
SEGMENT = 1 << 22
MAP_BITS = 1 << 27
MAP_SLICE = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchored_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with the same anchor: first start, end of starts, anchor position and anchor hash."""
    for at in range(0, max(0, len(text) - LENGTH + 1), SEGMENT):
        part = text[at : at + SEGMENT + LENGTH - 1]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        count = len(part) - ANCHOR + 1
        hashes = words[:count] * FACTORS[0]
        for step in (1, 2):
            hashes ^= hashes >> np.uint64(29)
            hashes += words[8 * step : 8 * step + count]
            hashes *= FACTORS[step]
        hashes ^= hashes >> np.uint64(32)
        lowest = _sliding_min((hashes & ~PLACE) | np.arange(count, dtype=np.uint64), LENGTH - ANCHOR + 1)
        anchor = (lowest & PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        end = np.append(first[1:], len(anchor))
        yield first + at, end + at, anchor[first] + at, hashes[anchor[first]].view(np.int64)


def _digests(text: bytes, first: np.ndarray, end: np.ndarray) -> list[int]:
    return [xxhash.xxh64_intdigest(text[a : b + LENGTH - 1]) for a, b in zip(first.tolist(), end.tolist())]


def anchor_maps(docs: DataFrame) -> np.ndarray:
    """Bit maps of the anchors that repeat, of those with different surroundings, and of such with over ``CROWD`` places."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, digests = [np.zeros(0, np.int64)], []
            for text in text_bytes(batch.column(0)):
                for first, end, _, key in anchored_runs(text):
                    keys.append(key)
                    digests += _digests(text, first, end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.array(digests, np.uint64).view(np.int64))], ["key", "digest"])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = batches_of(batches)
        if table is None:
            return
        keys = table["key"].to_numpy().view(np.uint64) % np.uint64(MAP_BITS)
        chosen_by = (np.ones(len(keys), bool), table["mixed"].to_numpy(), table["busy"].to_numpy())
        slices, held = keys // np.uint64(MAP_SLICE), []
        for kind, chosen in enumerate(chosen_by):
            for at in np.unique(slices[chosen]).tolist():
                bits = np.unique(keys[chosen & (slices == at)] % np.uint64(MAP_SLICE)).astype("<u4")
                held.append((kind, at, bits.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*held), [pa.int32(), pa.int32(), pa.binary()])], ["kind", "slice", "bits"])

    def merged(table: pa.Table) -> pa.Table:
        bits = np.zeros(MAP_SLICE, bool)
        for part in table["bits"].to_pylist():
            bits[np.frombuffer(part, "<u4")] = True
        return pa.table({"kind": table["kind"][:1], "slice": table["slice"][:1], "bits": pa.array([np.packbits(bits).tobytes()])})

    repeated = (
        docs.select("text").mapInArrow(listed, "key long, digest long").groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1").withColumn("mixed", F.col("low") != F.col("high"))
        .select("key", "mixed", (F.col("mixed") & (F.col("n") > CROWD)).alias("busy"))
    )
    schema = "kind int, slice int, bits binary"
    maps = np.zeros((3, MAP_BITS // 8), np.uint8)
    for kind, at, bits in repeated.mapInArrow(mapped, schema).groupBy("kind", "slice").applyInArrow(merged, schema).collect():
        maps[kind, at * MAP_SLICE // 8 : (at + 1) * MAP_SLICE // 8] = np.frombuffer(bits, np.uint8)
    return maps


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.view(np.uint64) % np.uint64(MAP_BITS)
    return (bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def candidate_runs(docs: DataFrame) -> DataFrame:
    """Every run whose anchor may repeat: its document, start, anchor and digest, and its text if surroundings differ."""
    maps = docs.sparkSession.sparkContext.broadcast(anchor_maps(docs))
    names = ["owner", "size", "start", "key", "digest", "left", "right", "surroundings", "busy"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, mixed, busy = maps.value
        for batch in batches:
            rows = []
            for owner, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                for runs in anchored_runs(text):
                    chosen = _is_set(repeated, runs[3])
                    if not chosen.any():
                        continue
                    first, end, anchor, key = (r[chosen] for r in runs)
                    for a, b, p, k, d, m, c in zip(first.tolist(), end.tolist(), anchor.tolist(), key.tolist(), _digests(text, first, end),
                                                   _is_set(mixed, key).tolist(), _is_set(busy, key).tolist()):
                        rows.append((owner, len(text), a, k, d - (1 << 64) if d >> 63 else d, p - a, p - b + 1,
                                     text[a : b + LENGTH - 1] if m else None, c))
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 9, kinds)], names)

    return docs.select("owner", "text").mapInArrow(
        found, "owner long, size long, start long, key long, digest long, left int, right int, surroundings binary, busy boolean")


def with_longer_anchors(runs: DataFrame) -> DataFrame:
    """``runs`` with each anchor of over ``CROWD`` different surroundings replaced by longer ones.

    A run becomes one shorter run for every ``width`` places where its windows
    can begin before the anchor. The last width is one window, whose
    surroundings are all equal, so no anchor stays crowded.
    """
    done, reach = [], LENGTH - ANCHOR
    for width in (64, 16, 4, 1):
        busy = runs.where("busy")
        crowded = stored(
            busy.select("key", "digest").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > CROWD).select("key"), "crowded")
        if crowded.isEmpty():
            break
        done.append(runs.join(crowded, "key", "left_anti").select(runs.columns))
        low = F.col("part") * width
        high = F.least(low + width - 1, F.lit(reach))
        near, far = F.greatest("right", low), F.least("left", high)
        common = F.substring("surroundings", F.col("left") - low + 1, low + ANCHOR + reach - high)
        text = F.substring("surroundings", F.col("left") - far + 1, far - near + LENGTH)
        parts = busy.join(crowded, "key").withColumn("part", F.explode(F.sequence(
            F.floor(F.col("right") / width).cast("int"), F.floor(F.col("left") / width).cast("int"))))
        runs = stored(parts.select(
            "owner", "size", (F.col("start") + F.col("left") - far).alias("start"), F.xxhash64("key", "part", common).alias("key"),
            F.xxhash64(text).alias("digest"), far.alias("left"), near.alias("right"), text.alias("surroundings"), "busy"), "runs")
    for part in done:
        runs = runs.unionByName(part)
    return runs


def blind_trie_order(numbers: list[int], width: int) -> tuple[list[int], list[int]]:
    """Order of strings of ``width`` bytes (as big-endian numbers), and each one's common prefix with the one before.

    A blind trie keeps only the depths at which strings part. A new string
    follows its bytes at those depths to any leaf; one comparison with that
    leaf then tells where it really belongs.
    """
    def byte(number: int, depth: int) -> int:
        return number >> 8 * (width - 1 - depth) & 255

    root, same = 0, {0: [0]}
    for i in range(1, len(numbers)):
        number, node = numbers[i], root
        while isinstance(node, tuple):
            node = node[1].get(byte(number, node[0])) if byte(number, node[0]) in node[1] else next(iter(node[1].values()))
        common = width - ((number ^ numbers[node]).bit_length() + 7) // 8
        if common == width:
            same[node].append(i)
            continue
        same[i], leaf = [i], node
        above, node = None, root
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][byte(number, node[0])]
        if isinstance(node, tuple) and node[0] == common:
            node[1][byte(number, common)] = i
            continue
        parted = (common, {byte(numbers[leaf], common): node, byte(number, common): i})
        if above is None:
            root = parted
        else:
            above[1][byte(number, above[0])] = parted
    order, shared, stack = [], [], [(root, -1)]
    while stack:
        node, common = stack.pop()
        if isinstance(node, tuple):
            children = sorted(node[1].items())
            stack += [(child, node[0] if k else common) for k, (_, child) in reversed(list(enumerate(children)))]
        else:
            order += same[node]
            shared += [common] + [width] * (len(same[node]) - 1)
    return order, shared


def deep_shallow_order(group: np.ndarray, strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort zero-padded strings within their groups; also each one's common prefix with the one before, -1 for a new group."""
    padded = [s.ljust(width, b"\0") for s in strings]
    head = np.frombuffer(b"".join(s[:SHALLOW] for s in padded), ">u8").reshape(-1, SHALLOW // 8).astype(np.uint64)
    order = np.lexsort((*head.T[::-1], group))
    head, group = head[order], group[order]
    shared = np.full(len(order), -1)
    differ = head[1:] ^ head[:-1]
    equal = np.cumprod(differ == 0, axis=1).sum(axis=1)
    inside = np.flatnonzero(group[1:] == group[:-1])
    for word in range(SHALLOW // 8):
        at = inside[equal[inside] == word]
        shared[at + 1] = 8 * word + sum((differ[at, word] >> np.uint64(8 * k) == 0).astype(int) for k in range(1, 8))
    deep = np.zeros(len(order), bool)
    deep[inside[equal[inside] == SHALLOW // 8] + 1] = True
    starts = np.flatnonzero(~deep)
    sizes = np.diff(np.append(starts, len(order)))
    for at, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = order[at : at + size]
        ranks, common = blind_trie_order([int.from_bytes(padded[i]) for i in members.tolist()], width)
        order[at : at + size] = members[ranks]
        shared[at + 1 : at + size] = common[1:]
    return order, shared


def repeated_shifts(group: np.ndarray, texts: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every text and every distance of a window's start before the anchor: whether that window occurs in another text."""
    count, width = len(texts), LENGTH - ANCHOR
    after = deep_shallow_order(group, [t[a + ANCHOR :] for t, a in zip(texts, left.tolist())], width)
    before = deep_shallow_order(group, [t[:a][::-1] for t, a in zip(texts, left.tolist())], width)
    out = np.zeros((count, width + 1), bool)
    classes = np.zeros((2, count), np.int64)
    for shift in range(width + 1):
        own = np.flatnonzero((right <= shift) & (shift <= left))
        for side, ((order, shared), depth) in enumerate(((after, width - shift), (before, shift))):
            classes[side, order] = np.cumsum(shared < depth)
        both = classes[0, own] * (count + 1) + classes[1, own]
        order = np.argsort(both, kind="stable")
        twin = both[order][1:] == both[order][:-1]
        out[own[order[1:][twin]], shift] = out[own[order[:-1][twin]], shift] = True
    return out


def repeated_windows(runs: DataFrame) -> DataFrame:
    """``(key, digest, first, last)``: the windows of each distinct run that occur elsewhere, counted from its start."""
    distinct = runs.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.first("left").alias("left"), F.first("right").alias("right"),
        F.first("surroundings").alias("text"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = batches_of(batches)
        if table is None:
            return
        key, digest, n, left, right = (table[c].to_numpy() for c in ("key", "digest", "n", "left", "right"))
        _, group, size = np.unique(key, return_inverse=True, return_counts=True)
        repeated = np.zeros((table.num_rows, LENGTH - ANCHOR + 1), bool)
        mixed = np.flatnonzero(size[group] > 1)
        if len(mixed):
            texts = table["text"].take(pa.array(mixed)).to_pylist()
            repeated[mixed] = repeated_shifts(group[mixed], texts, left[mixed], right[mixed])
        shifts = np.arange(repeated.shape[1])
        repeated |= (n > 1)[:, None] & (right[:, None] <= shifts) & (shifts <= left[:, None])
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (key[row], digest[row], left[row] - high, left[row] - low)], ["key", "digest", "first", "last"])

    return distinct.repartition("key").mapInArrow(compared, "key long, digest long, first long, last long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` per row of ``docs (doc_id, text)``.

    Every byte covered by a ``LENGTH``-byte string that also starts anywhere
    else in the corpus is removed; ``kept`` holds the other bytes. NULL texts
    count as empty, and shorter texts lose nothing. All copies of a repeated
    row lose their text. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("owner"), text.alias("text"))
    runs = with_longer_anchors(stored(candidate_runs(rows), "runs"))
    spans = (
        runs.drop("surroundings", "busy").join(repeated_windows(runs), ["key", "digest"])
        .groupBy("owner", "size").agg(F.collect_set(F.struct(
            (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + LENGTH).alias("to"))).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                kept, end, pieces = [], 0, 0
                for a, b in sorted((s["from"], s["to"]) for s in spans or []):
                    if a > end or not pieces:
                        kept.append(text[end:a])
                        pieces += 1
                    end = max(end, b)
                kept = b"".join([*kept, text[end:]])
                out.append((len(text), len(text) - len(kept), pieces, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = rows.withColumn("size", F.octet_length("text").cast("long")).join(spans, ["owner", "size"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much repeated text every stored document loses, and a digest of what is left."""
    return without_repeats(read_corpus(spark, base_dir, "documents")).drop("kept")
