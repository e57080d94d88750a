"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into whole sequences and a rest. How
many pieces of each length there are is all that packing needs, and that
histogram has at most ``capacity`` rows however large the corpus is:

1. Reduction (after Martello and Toth): small sets of lengths that no other
   choice can beat are fixed for good. A piece that nothing fits beside fills
   a sequence alone; a piece and its exact complement fill one together; a
   piece beside which only one other fits takes the longest that does.
2. The remainder is packed best fit, longest first, a whole batch of equal
   pieces at a time.

Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinfold.llm.common import read_corpus, stored

CAPACITY = 4096
END_ID = 1
END = np.array([END_ID], "<u4").tobytes()
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 2_000
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# A control character that is a token of its own, to tell words apart that are encoded together.
MARK = "\x01"
TOKENIZER_FILE = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered. New words of many texts
    are encoded in one call, as calls cost more than words, and without the
    punctuation at their end, as most of them are known then. Of more than
    ``CACHED_WORDS`` words those not met lately are forgotten.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known, self.older = Tokenizer.from_str(definition), {}, {}
        self.mark = self._encoded(MARK)

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``."""
        apart = [w for w in words if MARK.encode() in w]
        self.known.update((w, self._encoded(w.decode("utf-8", "replace")).tobytes()) for w in apart)
        words = [w for w in words if MARK.encode() not in w] if apart else words
        if words:
            ids = self._encoded(f" {MARK} ".join([*(w.decode("utf-8", "replace") for w in words), ""]))
            ends, data = (np.flatnonzero(ids == self.mark[0]) * 4).tolist(), ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *(end + 4 for end in ends)], ends, strict=False))

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {}, self.known
        missing = words.difference(self.known)
        met = missing.intersection(self.older)
        self.known.update((w, self.older[w]) for w in met)
        cut, parts = [], set()
        for word in missing - met:
            stem = word if b"<|" in word else word.rstrip(PUNCTUATION)
            # After a letter or digit, punctuation always begins a token of its own.
            if stem and len(stem) < len(word) and stem.decode("utf-8", "replace").lower()[-1].isalnum():
                cut.append((word, stem, word[len(stem) :]))
                parts.update(cut[-1][1:])
            else:
                parts.add(word)
        self._encode(list(parts.difference(self.known)))
        self.known.update((word, self.known[stem] + self.known[tail]) for word, stem, tail in cut)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where each text's begin, with the end of the last."""
        # The tokenizer lowers case itself; doing it first makes fewer words, but would turn text into special tokens.
        texts = pc.fill_null(texts, "")
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        lists = pc.ascii_split_whitespace(lowered.cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        # White space at either end of a text leaves an empty word there, which has no ids.
        distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
        self._learn({w for w in distinct if w})
        found = [self.known[w] if w else b"" for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        place, begins = words.indices.to_numpy(), np.cumsum(sizes) - sizes
        sizes, begins = sizes[place], begins[place]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and an end id, cut at ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in (b.slice(start, TEXTS_AT_ONCE) for b in batches for start in range(0, b.num_rows, TEXTS_AT_ONCE)):
            owner, piece, length, crc = [], [], [], []
            ids, ends = tokenizer.ids(batch.column(1))
            for row, (begin, end) in enumerate(pairwise(ends.tolist())):
                # The end id follows the last one, in a piece of its own where the others fill whole pieces.
                for i, at in enumerate(range(begin, end + 1, capacity)):
                    part, last = ids[at : min(at + capacity, end)], at + capacity > end
                    so_far = zlib.crc32(part)
                    owner.append(row), piece.append(i), length.append(len(part) + last), crc.append(zlib.crc32(END, so_far) if last else so_far)
            pieces = np.array(piece, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(pieces.astype(np.int32)),
                 pa.array(pieces * capacity), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def reduce_instance(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fix dominating sets and take their pieces out of ``counts``; returns ``(how many sequences, lengths)``."""
    fixed = []

    def fix(lengths: list[int], times: int) -> None:
        fixed.append((times, lengths))
        np.subtract.at(counts, lengths, times)

    for long in range(capacity, capacity // 2, -1):
        if counts[long] and counts[capacity - long]:
            fix([long, capacity - long], int(min(counts[long], counts[capacity - long])))
    if capacity % 2 == 0 and counts[capacity // 2] > 1:
        fix([capacity // 2] * 2, int(counts[capacity // 2] // 2))
    for long in range(capacity, 0, -1):
        while counts[long]:
            left = counts.copy()
            left[long] -= 1
            present = np.flatnonzero(left[: capacity - long + 1])
            if not len(present):
                alone = int(counts[long]) if 2 * long > capacity else 1
                fix([long], alone)
                continue
            small = present[0]
            second = small if left[small] > 1 else present[1] if len(present) > 1 else capacity
            if long + small + second <= capacity:
                break
            partner = int(present[-1])
            fix([long, partner], 1 if partner == long else int(min(counts[long], counts[partner])))
        if counts[long]:
            break
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Pack what is left in ``counts``: each piece, longest first, goes where the least room that fits it is left."""
    # Open sequences by the room they have left, equal ones together.
    rooms: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[length]), length
        while left:
            while room < capacity and not rooms[room]:
                room += 1
            each = room // length
            times, lengths = rooms[room].pop() if rooms[room] else (-(-left // each), [])
            # What a piece leaves of the least room is less still, so the next one of its length goes there too.
            full = min(times, left // each)
            rest = left - full * each if full < times else 0
            for number, pieces, now in ((full, each, room - each * length), (int(rest > 0), rest, room - rest * length),
                                        (times - full - (rest > 0), 0, room)):
                if number:
                    rooms[now].append((number, lengths + [length] * pieces))
            left -= full * each + rest
        counts[length] = 0
    return [group for groups in rooms for group in groups]


def places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows ``(length, first rank, uses per sequence, first sequence, offset)`` by length and rank.

    The pieces of one length are numbered from 0; each row says where a run of them goes.
    """
    rows, taken, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            uses = lengths.count(length)
            first = taken.get(length, 0)
            rows.append((length, first, uses, sequence, offset))
            taken[length] = first + uses * times
            offset += uses * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``pieces`` is a stored table with a column ``length``.

    Ranks within a length come from a hash bucket and a running count of the
    buckets before it, so a length that most pieces share is spread out.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    table = places(reduce_instance(counts, capacity) + best_fit(counts, capacity))
    shared = spark.sparkContext.broadcast(table)
    columns = pieces.columns
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = hashed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*columns))
    ).join(offsets, ["length", "_bucket"]).select(*columns, (F.col("_rank") - 1 + F.col("_before")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        span = int(rows[:, 1].max(initial=0)) + 1
        keys = rows[:, 0].astype(object) * span + rows[:, 1] if span > 1 << 50 else rows[:, 0] * span + rows[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            row = rows[np.searchsorted(keys, length * span + np.minimum(rank, span - 1), side="right") - 1]
            turn, at = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 3] + turn), pa.array(row[:, 4] + at * length)],
                [*columns, "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every row of ``docs (doc_id, text)`` in a sequence of at most ``capacity`` ids.

    NULL and empty texts are one end id. Repeated rows are packed as often as
    they come; other columns are ignored. ``tokenizer_path`` names a tokenizer
    definition; by default the word tokenizer in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return packed(stored(token_pieces(docs, definition, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every stored document goes."""
    return pack_documents(read_corpus(spark, base_dir, "documents"))
