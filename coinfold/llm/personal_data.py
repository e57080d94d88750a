"""Personal data and credentials in texts, found with DataFrame functions alone.

E-mail addresses, IP addresses, card and phone numbers have exact rules. Keys
and passwords have none, so several weak labelers vote on each candidate: its
shape, a gazetteer of known key prefixes, cue words before it, how it is
joined to them, and its mix of digits. Expectation-maximisation over the vote
patterns estimates how reliable each labeler is without any labelled data, and
the resulting soft labels train a logistic classifier of spans.

Only counts of vote patterns reach the driver, at most ``2 ** len(LABELERS)``.
All expressions run inside the JVM; repeated groups are possessive, which
keeps matching iterative, so very long runs of digits do not exhaust the stack.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import read_corpus

# Equivalent forms of each kind's rule: a match can only begin where a run of its characters begins.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Words that announce a credential.
CUE_WORDS = "password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth"
# After "cue word =" or "cue word:" everything up to white space or a quote may be a credential. The tests before it are in
# order of their cost, and look at most 64 characters ahead, so that long runs stay cheap.
ASSIGNED = (r"(?<=[=:\s\"'])(?<=[=:]\s{0,2}[\"']?)(?<=(?i:" + CUE_WORDS + r")s?[\"']?\s{0,2}[=:]\s{0,2}[\"']?)"
            r"(?=[^\s\"']{0,64}?[0-9])(?=[^\s\"']{0,64}?[A-Za-z])[^\s\"']{8,}(?<![.,;:!?)\]}>])")
# Elsewhere it begins with a long run of letters and digits, and may go on in further parts.
STANDING = (r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9]*+[A-Za-z_])[A-Za-z0-9_]{12,}+"
            r"[A-Za-z0-9_.+/=-]*(?<=[A-Za-z0-9_=])")
SECRET = f"{ASSIGNED}|{STANDING}"
KINDS = ["email", "ip", "card", "phone"]

CONTEXT_CHARS = 24
CUES = f"(?i)({CUE_WORDS})"
# Openings of keys that well-known services issue.
KEY_PREFIXES = r"^(AKIA|ASIA|AIza|ghp_|gho_|glpat|sk_live|sk_test|pk_live|xox[abps]|SG_|eyJ)"

# Votes of the weak labelers on one candidate ``value`` with the characters ``before`` it.
LABELERS = {
    "shape": lambda value, before: value.rlike(r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z0-9]{16,})$"),
    "gazetteer": lambda value, before: value.rlike(KEY_PREFIXES),
    "context": lambda value, before: before.rlike(CUES),
    "assignment": lambda value, before: before.rlike(r"[=:]\s*[\"']?$"),
    "digits": lambda value, before: F.length(F.regexp_replace(value, "[^0-9]", "")) * 5 >= F.length(value),
}


def matches(text: Column, pattern: str) -> Column:
    """Every match as ``struct(start, stop, value)``, positions in code points, ``stop`` exclusive."""
    found = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.lit(0).cast("long").alias("at")
    empty = F.array().cast("array<struct<start: bigint, stop: bigint, value: string>>").alias("spans")

    def add(done: Column, next_: Column) -> Column:
        begin = done["at"] + F.length(next_["gap"])
        end = begin + F.length(next_["value"])
        span = F.struct(begin.alias("start"), end.alias("stop"), next_["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    return F.aggregate(found, F.struct(start, empty), add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _found(text: Column, hint: Column, pattern: str, valid=None) -> Column:
    """Valid matches; texts that fail the cheap test ``hint`` are not searched."""
    spans = matches(text, pattern)
    spans = F.filter(spans, lambda s: valid(s["value"])) if valid else spans
    return F.when(hint, spans).otherwise(F.array().cast("array<struct<start: bigint, stop: bigint, value: string>>"))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with one array of spans per kind, and ``_secret``: candidates with the labelers' votes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    out = docs.withColumns({
        "_email": _found(text, text.contains("@"), EMAIL),
        "_ip": _found(text, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP, _valid_ip),
        "_card": _found(text, text.rlike(r"[0-9](?:[ -]?[0-9]){15}"), CARD, lambda v: F.call_function("luhn_check", _digits(v))),
        "_phone": _found(text, text.contains("+"), PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
        "_raw": _found(text, text.rlike(SECRET), SECRET),
    })

    def voted(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, (first + 1).cast("int"), (span["start"] - first).cast("int"))
        votes = [vote(span["value"], before).cast("int").alias(name) for name, vote in LABELERS.items()]
        return F.struct(span["start"].alias("start"), span["stop"].alias("stop"), *votes)

    return out.withColumn("_secret", F.transform("_raw", voted)).drop("_raw")


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """Chance that each vote pattern marks a real span, by expectation-maximisation over ``(votes, count)``."""
    total = sum(n for _, n in patterns)
    labelers = range(len(patterns[0][0]) if patterns else 0)
    # To begin with, more votes make a span likelier.
    chance = [min(0.95, max(0.05, sum(v) / len(v))) for v, _ in patterns]
    for _ in range(rounds):
        real = sum(c * n for c, (_, n) in zip(chance, patterns))
        prior = (real + 1) / (total + 2)
        hit = [(sum(c * n * v[i] for c, (v, n) in zip(chance, patterns)) + 1) / (real + 2) for i in labelers]
        slip = [(sum((1 - c) * n * v[i] for c, (v, n) in zip(chance, patterns)) + 1) / (total - real + 2) for i in labelers]
        chance = []
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(hit[i] / slip[i]) if votes[i] else math.log((1 - hit[i]) / (1 - slip[i])) for i in labelers)
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return chance


def fit_classifier(patterns: list[tuple[tuple[int, ...], int]], steps: int = 2000, rate: float = 1.0) -> list[float]:
    """Weights (one per labeler, then a constant) of a logistic classifier trained on the soft labels.

    As many made-up examples without any vote count as not a span, so that a
    corpus whose candidates are all real does not teach to accept everything.
    """
    width = len(LABELERS) + 1
    weights = [0.0] * (width - 1) + [-1.0]
    total = sum(n for _, n in patterns)
    target = reliabilities(patterns)
    patterns, target = [*patterns, ((0,) * (width - 1), total)], [*target, 0.0]
    for _ in range(steps if total else 0):
        slope = [0.001 * w for w in weights]
        for (votes, n), wanted in zip(patterns, target):
            x = (*votes, 1)
            score = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x))))
            for i in range(width):
                slope[i] += (score - wanted) * x[i] * n / total
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return weights


def train(docs: DataFrame) -> list[float]:
    """Learn the span classifier from the candidates in all of ``docs (text)``."""
    names = list(LABELERS)
    rows = with_candidates(docs.select("text")).select(F.explode("_secret").alias("s")).groupBy(
        *[F.col(f"s.{n}").alias(n) for n in names]).count().collect()
    return fit_classifier(sorted((tuple(r[n] for n in names), r["count"]) for r in rows))


def with_spans(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of ``struct(kind, start, stop)``, by kind and then start.

    ``base`` holds the kinds with exact rules; ``spans`` also the credentials
    that the classifier accepts (kind ``secret``), unless they touch a base
    span. NULL and empty texts hold none. All rows and other columns pass
    through.
    """
    def named(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    def accepted(span: Column) -> Column:
        score = F.lit(weights[-1])
        for name, weight in zip(LABELERS, weights):
            score = score + span[name] * F.lit(weight)
        touches = F.exists("base", lambda b: (b["start"] < span["stop"]) & (span["start"] < b["stop"]))
        return (score > 0) & ~touches

    found = with_candidates(docs).withColumn("base", F.concat(*[named(k) for k in KINDS]))
    found = found.withColumn("_secret", F.filter("_secret", accepted))
    return found.withColumn("spans", F.concat("base", named("secret"))).drop("_secret", *[f"_{k}" for k in KINDS])


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first one names the mask."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        more = F.when(span["start"] >= done["at"], F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.concat(done["out"], more).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def number_of(kind: str) -> Column:
    """How many spans of one kind ``base`` holds."""
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every stored document: counts by kind, all spans, and a digest of the exact ones."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = with_spans(docs, train(docs))
    counts = [number_of(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
