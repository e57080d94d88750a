"""Text-corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from coinfold.llm import (
    decontamination, fingerprints, main_text, neighbours, packing, personal_data, quality, repeated_text, toxicity,
)
from coinfold.llm.common import merged_labels

DOCS = "doc_id long, text string"


def words(rng: random.Random, count: int, size: int = 400) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(count))


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = words(rng, 300)
    return [base, base, base.replace("w7 ", "w8 "), base[:900], base[100:700] + " x " + base[710:1300], None, "", " \n\t ", "one two",
            "ab" * 700, "é ü " * 90, words(rng, 20_000), *[base[i * 9 : i * 9 + 260] for i in range(40)]]


@pytest.mark.parametrize("crowd", [1000, 3, 1])
def test_repeated_bytes_equal_brute_force(spark, odd_texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    texts = [(t or "").encode() for t in odd_texts]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {}
    for doc, t in enumerate(texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[doc] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = repeated_text.without_repeats(spark.createDataFrame(list(enumerate(odd_texts)), DOCS)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == want


def test_no_anchor_of_a_common_passage_stays_crowded(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 10)
    rng = random.Random(8)
    passage = words(rng, 60)
    docs = spark.createDataFrame([(i, words(rng, 80) + passage + words(rng, 80)) for i in range(60)], "owner long, text string")
    runs = repeated_text.candidate_runs(docs)
    crowds = [
        frame.where("surroundings IS NOT NULL").groupBy("key").agg(F.countDistinct("digest").alias("n")).agg(F.max("n")).first()[0]
        for frame in (runs, repeated_text.with_longer_anchors(runs))
    ]
    assert crowds[0] == 60 and crowds[1] <= 10


def test_blind_trie_sorts_like_bytes():
    rng = random.Random(2)
    strings = [bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(80)]
    order, shared = repeated_text.blind_trie_order([int.from_bytes(s) for s in strings], 6)
    assert [strings[i] for i in order] == sorted(strings)
    pairs = zip(order, order[1:], shared[1:])
    assert all(len(os.path.commonprefix([strings[a], strings[b]])) == n for a, b, n in pairs)


def test_fingerprint_groups_equal_brute_force(spark, odd_texts):
    rows = fingerprints.near_duplicates(spark.createDataFrame(list(enumerate(odd_texts)), DOCS)).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    labels = np.arange(len(rows))
    for i in range(len(rows)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)
        labels = merged_labels(labels, np.full(len(near), i), near)
    smallest = defaultdict(lambda: 1 << 60)
    for label, row in zip(labels, rows):
        smallest[label] = min(smallest[label], row.doc_id)
    assert [r.component_id for r in rows] == [smallest[label] for label in labels]
    assert {r.fingerprint for r in rows if r.doc_id in (5, 6, 7)} == {"0" * 16}


def test_fingerprints_follow_the_majority_of_shingle_hashes(odd_texts):
    for text in [*odd_texts, "a b c d a b c d a b c d", "ÄB\u00a0c\x0bD  e\x1cf", "One two", "x " * 500]:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprints.fingerprint((text or "").encode()) == want


@pytest.mark.parametrize("count", [33, 700, 2500])
def test_hierarchical_index_links_all(count):
    rng = np.random.default_rng(count)
    flips = np.uint64(1) << rng.integers(0, 28, (count, 5), dtype=np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    values = values[np.argsort(fingerprints.gray_rank(values))]
    want = np.arange(len(values))
    for i in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2)
        want = merged_labels(want, np.full(len(near), i), near)
    assert np.array_equal(fingerprints.linked_in_group(values, 2), want)


def test_neighbours_match_full_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 48)).tolist()
    vectors[5] = vectors[9] = vectors[0]
    odd = [None, [0.0] * 48, [float("nan")] * 48, [None] + [1.0] * 47, [float("inf")] * 48, []]
    frame = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 30 == 0).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    matrix, hits = np.array(vectors), 0
    for q in range(0, 900, 30):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(900), distance))[:10]
        hits += len({i for i, _ in got[q]} & set(best.tolist()))
        assert all(s == distance[i] for i, s in got[q])
    assert len(got) == 30 and hits >= 0.9 * 300
    assert [i for i, _ in got[0][:2]] == [5, 9]


def test_neighbours_come_from_every_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    matrix = np.random.default_rng(3).normal(size=(600, 16))
    frame = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    # Small tables would else be merged into one task.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = neighbours.nearest(frame, F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    got = defaultdict(set)
    for r in found:
        got[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 600, 5):
        distance = ((matrix - matrix[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits += len(got[q] & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.98 * 1200


def test_repeated_query_has_one_list(spark):
    rows = [(0, [0.5, 1.0])] * 2 + [(i, [float(i), 1.0]) for i in range(1, 15)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == list(range(1, 11))


def test_each_piece_goes_where_least_room_is_left():
    rng = random.Random(4)
    for _ in range(200):
        lengths = sorted((rng.randint(1, 30) for _ in range(rng.randrange(1, 60))), reverse=True)
        want = []
        for length in lengths:
            fits = [s for s in want if sum(s) + length <= 30]
            (max(fits, key=sum) if fits else want.append([]) or want[-1]).append(length)
        plan = packing.best_fit(np.bincount(lengths, minlength=31), 30)
        assert sorted(sum(s) for s in want) == sorted(sum(s) for times, s in plan for _ in range(times))
        assert sorted(n for times, s in plan for n in s * times) == sorted(lengths)


def test_packing_round_trip_and_count(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [*odd_texts, "<|ENDOFTEXT|> A<|endoftext|>b It's 12,5 x"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), path).collect()
    encoder, want = Tokenizer.from_file(path), {}
    for doc, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            want[doc, at // 4096] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
    assert len(filled) <= math.ceil(sum(filled.values()) / 4096) + 1


def test_reduction_keeps_the_fewest_sequences():
    rng = random.Random(3)

    def fewest(left: tuple[int, ...], capacity: int) -> int:
        if not left:
            return 0
        first, rest, best = left[0], left[1:], len(left)
        for mask in range(1 << len(rest)):
            inside = [x for i, x in enumerate(rest) if mask >> i & 1]
            if first + sum(inside) <= capacity:
                best = min(best, 1 + fewest(tuple(x for i, x in enumerate(rest) if not mask >> i & 1), capacity))
        return best

    for _ in range(60):
        lengths = tuple(sorted((rng.randint(2, 12) for _ in range(7)), reverse=True))
        counts = np.bincount(lengths, minlength=13)
        fixed = packing.reduce_instance(counts, 12)
        rest = tuple(np.repeat(np.arange(13), counts)[::-1].tolist())
        assert sum(n for n, _ in fixed) + fewest(rest, 12) == fewest(lengths, 12)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (rule, good) in rules.items() for m in re.finditer(rule, text)
            if good(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_matches_plain_rules(spark):
    texts = ["a@b.c_d@e.f x@@y.z a@b.c.@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255", "4111 1111 1111 1111 and 4111-1111-1111-1111",
             "+1 (555) 010-4567.+44 20 7946 0958 +12", "😀é a@b.co 😀 4111111111111111", "", None, "1 " * 9000, "1" * 9000, "a." * 5000 + "@x" + ".y" * 5000,
             "set password=0123456789abcdef0123 now", "the longwordwithoutdigits and part x12345678901234"]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS + ", lang string")
    rows = personal_data.with_spans(frame, [2.0, 2.0, 2.0, 2.0, 2.0, -3.0]).collect()
    assert all([tuple(s) for s in r.base] == exact_spans(r.text or "") for r in rows)
    assert [r.lang for r in rows] == ["kept"] * len(texts)
    secrets = {r.doc_id: [r.text[s.start : s.stop] for s in r.spans if s.kind == "secret"] for r in rows}
    assert secrets[10] == ["0123456789abcdef0123"] and not secrets[11]
    masked = personal_data.masked_text(F.col("text"), F.col("spans"))
    out = dict(map(tuple, personal_data.with_spans(frame.where("doc_id in (4, 10)"), [2.0] * 5 + [-3.0]).select("doc_id", masked).collect()))
    assert out == {4: "😀é [EMAIL] 😀 [CARD]", 10: "set password=[SECRET] now"}


def test_long_credentials_are_found_and_masked(spark):
    # Made-up tokens.
    tokens = ["eyJ" + "a1B2" * n for n in (5, 40, 2000)]
    docs = spark.createDataFrame([(i, f"token = {t} end") for i, t in enumerate(tokens)], DOCS)
    found = personal_data.with_spans(docs, personal_data.train(docs))
    masked = found.select(personal_data.masked_text(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in masked] == ["token = [SECRET] end"] * 3


def test_credentials_with_punctuation_are_masked_whole(spark, data_root):
    # Made-up credentials.
    texts = {"password: Tr0ub4dor&3": "password: [SECRET]", "aws_secret_access_key = wJalr/K7MD+NG/bPxRfi": "aws_secret_access_key = [SECRET]",
             'send {"token":"eyJhbGci0iJI.eyJzdWIi0iIx.Sf1KxwRJ-SMe_K"} now.': 'send {"token":"[SECRET]"} now.',
             "The password: it was lost in 1920. Token: a coin.": None, "see section: part2 of http://a.example/2020/05": None}
    weights = personal_data.train(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    found = personal_data.with_spans(spark.createDataFrame(list(enumerate(texts)), DOCS), weights)
    masked = dict(map(tuple, found.select("text", personal_data.masked_text(F.col("text"), F.col("spans"))).collect()))
    assert masked == {text: wanted or text for text, wanted in texts.items()}


def test_long_runs_of_assignments_stay_cheap(spark):
    runs = ["token=" * 50_000, "=" * 300_000, "token=" + "." * 300_000, "a1" * 150_000 + "-" * 100_000]
    found = personal_data.with_spans(spark.createDataFrame(list(enumerate(runs)), DOCS), [2.0] * 5 + [-3.0])
    assert found.count() == len(runs) and found.selectExpr("sum(size(spans))").first()[0] is not None


def test_votes_reveal_reliable_labelers():
    chance = personal_data.reliabilities([((1, 1, 1), 90), ((1, 1, 0), 10), ((0, 0, 1), 60), ((0, 0, 0), 240)])
    assert min(chance[:2]) > 0.9 and max(chance[2:]) < 0.1


def test_reordered_and_clean_documents(spark):
    rng = random.Random(8)
    item = words(rng, 40).split()
    other = words(rng, 500)
    docs = [" ".join([other, *item, other]), " ".join([*item[20:], "gap", *item[:20]]).upper(), " ".join(item[:18]) + other, other, None, ""]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], DOCS + ", leaked string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    rows = decontamination.with_leaks(frame, bench, keep=["doc_id"]).collect()
    assert {r.doc_id: [m.item_id for m in r.leaked] for r in rows} == {0: [1], 1: [1], 2: [], 3: [], 4: [], 5: []}
    assert decontamination.with_leaks(frame, bench.limit(0)).where(F.size("leaked") > 0).count() == 0


def test_item_with_a_refrain_is_found():
    item = b"row row row your boat " * 10
    assert decontamination.Seeds([(1, item)], 5).leaked(b"before " + item + b"after", 0.8) == [{"item_id": 1, "coverage": 1.0}]


def test_tiling_marks_longest_passages_first():
    doc, item = np.array([1, 2, 3, 9, 1, 2, 3, 4, 5]), np.array([1, 2, 3, 4, 5, 1, 2, 3])
    assert decontamination.covered_words(doc, item, 3) == 8
    assert decontamination.covered_words(doc[4:], item, 3) == 5


def labelled(rng: random.Random, count: int) -> list[tuple[int, str | None, int, int]]:
    rows = []
    for i in range(count):
        bad, rude = rng.random() < 0.4, rng.random() < 0.3
        text = words(rng, rng.randint(30, 300))
        text += " JUNK!! SPAM!! " * 40 if bad else ""
        rows.append((i, text.replace("w3 ", "grumble ").replace("w4 ", "blast ") if rude else text, int(not bad), int(rude)))
    return rows


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = labelled(rng, 900)
    frame = spark.createDataFrame(rows, DOCS + ", quality int, toxic int")
    docs, seen = frame.select("doc_id", "text"), frame.where("doc_id < 600")
    empty = spark.createDataFrame([(-1, None), (-2, "")], DOCS)
    scored = quality.with_quality(docs.union(empty), quality.train(docs, seen)).collect()
    right = [(r.score >= 0.5) == rows[r.doc_id][2] for r in scored if r.doc_id >= 600]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in scored)
    found = toxicity.with_severity(docs.union(empty), toxicity.train(docs, seen)).collect()
    has_term = {i: "grumble" in t or "blast" in t for i, t, _, _ in rows}
    right = [(r.toxic_chance >= 0.5) == has_term[r.doc_id] for r in found if r.doc_id >= 600]
    assert np.mean(right) > 0.9 and all(0 <= r.severity <= 2 for r in found)


class PlainTree:
    """Context-tree weighting of one binary choice at a time, straight from its definition."""

    def __init__(self, words: list[tuple[bytes, int]]) -> None:
        self.seen = defaultdict(lambda: [0, 0])
        self.longer = defaultdict(set)
        for word, n in words:
            for context, byte in self.steps(word):
                for bit in range(8) if n else ():
                    for length in range(len(context) + 1):
                        node = context[len(context) - length :], (1 << bit) + (byte >> (8 - bit))
                        self.seen[node][byte >> (7 - bit) & 1] += n
                        if length < len(context):
                            self.longer[node].add((context[len(context) - length - 1 :], node[1]))

    @staticmethod
    def steps(word: bytes) -> list[tuple[bytes, int]]:
        coded = b" " + word + (b" " if word else b"\n")
        return [(coded[:i], coded[i]) for i in range(1, len(coded))]

    def weight(self, node) -> tuple[float, float]:
        """Logarithms of the own and of the weighted probability."""
        a, b = self.seen[node]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if not self.longer.get(node):
            return own, own
        return own, np.logaddexp(own, sum(self.weight(n)[1] for n in self.longer[node])) - math.log(2)

    def chance(self, context: bytes, choice: int, way: int, length: int = 0) -> float | None:
        node = context[len(context) - length :], choice
        if sum(self.seen.get(node, (0, 0))) == 0:
            return None
        estimate = (self.seen[node][way] + 0.5) / (sum(self.seen[node]) + 1)
        deeper = self.chance(context, choice, way, length + 1) if length < len(context) else None
        if deeper is None:
            return estimate
        own, weighted = self.weight(node)
        share = math.exp(own - math.log(2) - weighted)
        return share * estimate + (1 - share) * deeper

    def score(self, word: bytes) -> float:
        return sum(math.log10(self.chance(context, (1 << bit) + (byte >> (8 - bit)), byte >> (7 - bit) & 1) or 0.5)
                   for context, byte in self.steps(word) for bit in range(8))


COUNT_MANY_WORDS = """
import re
import numpy as np
import pyarrow as pa
from coinfold.llm import language_model

def held():
    return int(re.search(r"Anonymous: +([0-9]+)", open("/proc/self/smaps_rollup").read())[1]) / 1024

def batches():
    rng = np.random.default_rng(1)
    for _ in range(3):
        numbers = (rng.pareto(0.5, (5_000, 500)) * 1_000 % 1e9).astype(int)
        yield pa.record_batch({"text": [" ".join(map(str, row)) for row in numbers.tolist()]})
        del numbers

for _ in batches():
    pass
before, most = held(), 0
for _ in language_model.counted_words(batches()):
    most = max(most, held())
print(most - before)
"""


def test_main_text_follows_the_host(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>ok?</div>"
            "<div class='post-%d'><h2>T &amp; U</h2><p>first  <b>part<br>here<p>second</div><div id='comments'><p>nice, very nice comment</div>"
            "<script>var x='</p>';</script><footer>end</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page % i) for i in range(4)]
    rows += [(10, "http://b.example/", None), (11, None, ""), (12, "x", "<nav>only</nav>"), (13, "http://a.example", "plain text")]
    got = {r.page_id: r for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2].text == "T & U\n\nfirst part here\n\nsecond" and got[2].n_chars == len(got[2].text)
    assert [got[i].text for i in (10, 11, 12, 13)] == ["", "", "", "plain text"]


LONG = "This sentence belongs to the article. " * 20


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "div class='elementor-widget'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrapped_page_keeps_its_article(wrapper, inner):
    page = (f"<body><nav>Home</nav><{wrapper}><{inner}><p>{LONG}</{inner}><div class='sidebar'>Other news</div></{wrapper.split()[0]}>"
            "<footer>end</footer></body>")
    assert main_text.text_at(main_text.read_page(page), None) == LONG.strip()


@pytest.mark.parametrize("outer", ["article", "div class='story'"])
def test_headline_and_lead_beside_a_long_body_are_kept(outer):
    page = (f"<body><nav>Home</nav><{outer}><h1>Headline</h1><p>A short lead.</p><div class='text'><p>{LONG}</div></{outer.split()[0]}>"
            "<footer>end</footer></body>")
    assert main_text.text_at(main_text.read_page(page), None) == "Headline\n\nA short lead.\n\n" + LONG.strip()


@pytest.mark.parametrize("post", ["article", "div"])
@pytest.mark.parametrize("beside", [
    "<section id='comments'><article class='comment'><p>{0}{0}</article></section>",
    "<section id='comments'><article><p>{0}{0}</article></section>",
    "<article class='reader-comment'><p>{0}{0}</article>",
    "<div class='related'><article><h3>Another post</h3><p>Its teaser.</article></div>",
])
def test_comments_and_teasers_marked_as_articles_stay_out(post, beside):
    page = f"<body><nav>Home</nav><{post}><p>{LONG}</{post}>{beside.format(LONG)}<footer>end</footer></body>"
    assert main_text.text_at(main_text.read_page(page), None) == LONG.strip()


def test_words_and_sentences_of_the_article_stay_whole():
    page = (f"<body><article class='has-comments'><p>super<wbr>cali<img src=x>fragil<br>istic</p><p>{LONG}</p>"
            "<div class='share-price'><p>The company's price per share rose by a tenth that day.</p></div>"
            "<div class='share'>Share this <a href=/s>now</a></div></article></body>")
    assert main_text.text_at(main_text.read_page(page), None) == (
        "supercalifragil istic\n\n" + LONG.strip() + "\n\nThe company's price per share rose by a tenth that day.")


def test_only_the_vote_tells_a_short_post_from_a_long_list(spark):
    post = "<div class='story'><p>%s</div>"
    long_list = f"<div class='archive'><p>{LONG}</div>"
    rows = [(i, "http://a.example/", "<body>" + post % (LONG * 2) + "<div class='archive'><p>Few words.</div></body>") for i in range(5)]
    rows += [(9, "http://a.example/9", "<body>" + post % "A short note." + "<ul><li><a href=/>All posts by date</a></ul>" + long_list + "</body>")]
    got = {r.page_id: r.text for r in main_text.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert "A short note." in got[9]
    assert "A short note." not in main_text.text_at(main_text.read_page(rows[-1][2]), None)


def test_deeply_nested_blocks_stay_in_the_article():
    page = f"<body><article><p>{LONG}</p>{'<blockquote>' * 3000}deep{'</blockquote>' * 3000}<p>last</p></article><div>other</div></body>"
    assert main_text.text_at(main_text.read_page(page), None) == LONG.strip() + "\n\ndeep\n\nlast"


def test_personal_data_report_counts_each_kind(spark, data_root):
    found = personal_data.document_personal_data(spark, f"{data_root}/sf0.001").collect()
    for r in found:
        kinds = Counter(s.split(":")[0] for s in r.spans.split(",") if s)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in personal_data.KINDS)
    assert sum(r.n_email for r in found) and sum(r.n_ip for r in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_clean_documents(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({"score": F.lit(1), "spans": F.lit("x"), "document": F.lit(2)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.schema.names == docs.schema.names
        assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, base).count() > 0


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, LONG), (1, "Something else entirely, on other matters."), (1, LONG), (2, LONG), (None, "no id")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[0], rows[1], rows[4]}, key=str)


def test_ids_of_odd_words_equal_the_tokenizers():
    definition = open(f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}").read()
    rng, whole = random.Random(1), Tokenizer.from_str(definition)
    texts = ["", " ", "don't x's '' ..a a.b.c a$$$ é, É! €, a€, ½. ² 33,3% <|endoftext|>. A<|STARTOFTEXT|>. \x01 a\x01b ß' İ. ΟΔΟΣ, x\xa0y. é. ́, 数据。 😀!",
             *("".join(rng.choice("aB1é.,'$ s t\x01\x02½😀") for _ in range(60)) for _ in range(300))]
    ids, ends = packing.WordTokenizer(definition).ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
