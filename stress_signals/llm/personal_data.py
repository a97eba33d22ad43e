"""Personal data: fixed rules, and boosted trees over further candidates.

Four rules with checks (Luhn, octets, digit counts) find e-mail addresses, IP
addresses, card numbers and phone numbers. Loose patterns propose more spans that
look like them. The rules confirm some of these as real and refute those that fail
a check; the others may be either. Boosted trees, fitted on a bounded sample, judge
them by their format and by the characters around them, and select those that are
like confirmed ones. Texts are searched and scored by SQL expressions alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kind, pattern, and a sign that a text needs for a match, if a rare one exists. Runs are possessive and
#: start where a run can, which changes no match but keeps long runs linear.
KINDS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ""),
    ("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+", ""),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
LOOSE = r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![0-9])\+?\(?[0-9](?:[\x20().:/-]{0,3}[0-9]){6,}+"
SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"
FEATURES = ("length", "digits", "letters", "at", "dots", "spaces", "dashes", "brackets", "others", "before", "after")
#: The rules ask phone numbers for a country code, so format is judged without it.
COUNTRY = r"^\+[0-9]{1,3}(?=[^0-9])[\x20.-]*"
#: What a candidate without confirmation counts in the fit, against 1 for a confirmed one.
UNSURE = 0.05


def _checked(spans: Column, kind: int) -> Column:
    """The spans whose value passes the check of its kind."""
    return F.filter(spans, lambda span: _valid(kind, span["value"]))


def _valid(kind: int, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.lit(True),
        value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
        F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        F.length(digits).between(8, 15),
    )[kind]


def located(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their places in code points. What lies between matches tells where they are."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans")))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"])


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``_text`` (null as empty), ``_base``, the rules' spans, and ``_loose``, candidates apart from these."""
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    none, found = F.array().cast(SPANS), []
    for kind, (_, pattern, sign) in enumerate(KINDS):
        spans = _checked(located(F.col("_text"), pattern, kind), kind)
        found.append(F.when(F.contains("_text", F.lit(sign)), spans).otherwise(none) if sign else F.when(F.col("_text").rlike(pattern), spans).otherwise(none))
    loose = F.when(F.col("_text").rlike(LOOSE), located(F.col("_text"), LOOSE, -1)).otherwise(none)
    return docs.withColumns({"_base": F.concat(*found), "_loose": loose})


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _refuted(span: Column) -> Column:
    """Whether a number of a card's length or an address's form fails the check of its kind."""
    value = span["value"]
    card = F.length(F.regexp_replace(value, "[^0-9]", "")).between(16, 19) & ~F.contains(value, F.lit("@"))
    return (card & ~_valid(2, value)) | (value.rlike(r"^[0-9]+(\.[0-9]+){3}$") & ~_valid(1, value))


def _features(text: Column, span: Column) -> Column:
    """Format and context of a candidate, as numbers."""
    value = F.regexp_replace(span["value"], COUNTRY, "")
    count = lambda signs: F.length(value) - F.length(F.regexp_replace(value, f"[{signs}]", ""))

    def kind(sign: Column) -> Column:
        return F.when(sign.rlike(r"^\s?$"), 0).when(sign.rlike(r"^\p{L}$"), 1).when(sign.rlike("^[0-9]$"), 2).when(sign.rlike("^[.,;:!?)]$"), 3).otherwise(4)

    before = F.when(span["start"] == 0, "").otherwise(F.substring(text, span["start"], F.lit(1)))
    values = [F.length(value), count("0-9"), count(r"\p{L}"), count("@"), count("."), count(" "), count("-"), count("()"), count(r"^0-9\p{L}@. ()+-"), kind(before), kind(F.substring(text, span["end"] + 1, F.lit(1)))]
    return F.struct(*(v.cast("double").alias(n) for v, n in zip(values, FEATURES, strict=True)))


@dataclass(frozen=True)
class Trees:
    """Boosted trees: nested (feature, limit, below, above) or leaf values, to be added up; and the margin to select from."""

    trees: tuple
    threshold: float

    def margin(self, features: Column) -> Column:
        def walk(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, limit, below, above = node
            return F.when(features[FEATURES[feature]] <= limit, walk(below)).otherwise(walk(above))

        return sum((walk(t) for t in self.trees), F.lit(0.0))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
    """A regression tree on the loss's slope and curvature, by exact splits."""
    gain_of = lambda g, h: g**2 / (h + 1)
    best = (1e-6, None, None)
    for feature in range(x.shape[1]) if depth else ():
        for limit in np.unique(x[:, feature])[:-1]:
            low = x[:, feature] <= limit
            gain = gain_of(slope[low].sum(), curve[low].sum()) + gain_of(slope[~low].sum(), curve[~low].sum()) - gain_of(slope.sum(), curve.sum())
            if gain > best[0]:
                best = (gain, feature, float(limit))
    if best[1] is None:
        return float(-0.3 * slope.sum() / (curve.sum() + 1))
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], _grow(x[low], slope[low], curve[low], depth - 1), _grow(x[~low], slope[~low], curve[~low], depth - 1)


def _apply(node, x: np.ndarray) -> np.ndarray:
    if not isinstance(node, tuple):
        return np.full(len(x), node)
    return np.where(x[:, node[0]] <= node[1], _apply(node[2], x), _apply(node[3], x))


def fit_trees(x: np.ndarray, real: np.ndarray, trees: int = 12, depth: int = 3) -> Trees:
    """Fit on confirmed candidates (``real``) and unsure ones, which may be real, too.

    Unsure ones count little, so that only formats and contexts with next to no
    confirmed ones are turned down. Without both kinds nothing is ever selected.
    """
    if real.all() or not real.any():
        return Trees((), np.inf)
    weight = np.where(real, 1, UNSURE)
    margins, grown = np.zeros(len(real)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margins))
        tree = _grow(x, weight * (p - real), weight * p * (1 - p), depth)
        grown.append(tree)
        margins += _apply(tree, x)
    return Trees(tuple(grown), 0.0)


def learn_trees(docs: DataFrame, documents: int = 20_000, candidates: int = 3000) -> Trees:
    """Fit on the candidates of a bounded sample of documents; refuted ones take no part."""
    drawn = docs.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").orderBy(F.xxhash64("_id"), "_id").limit(documents)
    sample = with_spans(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"), "left_semi"))
    judged = F.transform(F.filter("_loose", lambda s: _overlaps(s, F.col("_base")) | ~_refuted(s)), lambda s: F.struct(_features(F.col("_text"), s).alias("x"), _overlaps(s, F.col("_base")).alias("real"), s["start"].alias("start")))
    rows = sample.where(F.size("_loose") > 0).select("doc_id", F.explode(judged).alias("c")).orderBy(F.xxhash64("doc_id"), "doc_id", "c.start").limit(candidates).select("c.x.*", "c.real").collect()
    return fit_trees(np.array([r[:-1] for r in rows], float).reshape(len(rows), len(FEATURES)), np.array([r[-1] for r in rows], bool))


def found_spans(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``_spans`` to ``with_spans``: the rules' spans and the selected candidates, by kind, then start.

    A selected candidate with an @ counts as an e-mail address, others as a card
    number from 16 digits on, else as a phone number.
    """
    spans = with_spans(docs)
    if not np.isfinite(trees.threshold):
        return spans.withColumn("_spans", F.col("_base"))
    chosen = F.filter("_loose", lambda s: ~_overlaps(s, F.col("_base")) & ~_refuted(s) & (trees.margin(_features(F.col("_text"), s)) >= trees.threshold))
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    named = F.transform(chosen, lambda s: F.struct(F.when(F.contains(s["value"], F.lit("@")), 0).when(digits(s) >= 16, 2).otherwise(3).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return spans.withColumn("_spans", F.when(F.size("_loose") == 0, F.col("_base")).otherwise(F.array_sort(F.concat("_base", named.cast(SPANS)))))


def _listed(spans: str) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """One row per document: the number of rule matches by kind, a digest of their places, and all ``spans``.

    Places are ``kind:start:end`` in code points. Null texts are empty. Spans of
    different kinds may overlap. Other columns are ignored.
    """
    trees = trees or learn_trees(docs)
    spans = found_spans(docs.select("doc_id", "text"), trees).select("doc_id", "_base", "_spans")
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(i).alias(f"n_{name}") for i, (name, _, _) in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"), _listed("_spans").alias("spans"))


def redacted(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; overlapping spans become one.

    ``n_chars``, if there, follows the new text. Null texts stay null.
    """
    trees = trees or learn_trees(docs)
    names = F.array(*(F.lit(f"[{k[0]}]") for k in KINDS))

    def step(done: Column, span: Column) -> Column:
        tag = F.when(span["start"] >= done["at"], F.concat(F.substring(F.col("_text"), done["at"] + 1, span["start"] - done["at"]), F.get(names, span["kind"]))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], tag).alias("out"))

    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda done: F.concat(done["out"], F.substring(F.col("_text"), done["at"] + 1, F.length("_text")))
    text = F.when(F.size("_spans") == 0, F.col("text")).otherwise(F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest))
    found = found_spans(docs, trees).withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return found.select(*docs.columns)
