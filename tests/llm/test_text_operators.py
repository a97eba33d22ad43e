"""Operators on texts against brute force, on small texts made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stress_signals.llm import language, personal_data, quality, repeated_passages, toxicity

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "x" * 99), (905, "y" * 400), (906, "ab " * 200)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(count: int, seed: int) -> list[tuple[int, str]]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 8))) for _ in range(60)]
    bases = [[draw.choice(words) for _ in range(90)] for _ in range(8)]
    rows = []
    for i in range(count):
        text = list(draw.choice(bases))[draw.randrange(4) :]
        for _ in range(draw.randrange(4)):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i, draw.choice([" ", "  ", "\n"]).join(text)))
    return rows


def frame(spark, rows):
    """With a clashing column, as tables have them."""
    return spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, score long")


def empty(spark):
    return frame(spark, []).where("false")


def kept_by_brute_force(rows):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_passages_equal_brute_force(spark):
    rows = made_texts(60, 2) + ODD
    expected = kept_by_brute_force(rows)
    result = repeated_passages.without_repeats(frame(spark, [*rows, (None, "z" * 300)])).drop("kept").collect()
    assert {r[0]: tuple(r)[1:] for r in result if r[0] is not None} == expected
    assert [(r.n_bytes, r.n_removed) for r in result if r[0] is None] == [(300, 0)]
    assert repeated_passages.without_repeats(empty(spark)).count() == 0


def test_passages_of_repeated_words_are_told_apart(spark):
    """Windows with equal ends, in which one word gives way to the next at different places."""
    rows = [(i, f"{i} " + "the " * (20 + i) + "of, " * (41 - 2 * i) + "in " * (30 + i)) for i in range(12)]
    rows += [(20 + i, "a " * (50 + i) + "the " * (14 + i % 3) + "a " * 60) for i in range(12)]
    found = repeated_passages.without_repeats(frame(spark, rows)).drop("kept").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == kept_by_brute_force(rows)


def test_repeated_rows_are_no_repeats_of_each_other(spark, monkeypatch):
    rows = made_texts(60, 2)
    expected = kept_by_brute_force(rows)
    again = frame(spark, rows).union(frame(spark, rows[::3])).union(frame(spark, rows[:2]))
    for crowd in (repeated_passages.CROWD, 3):
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        found = repeated_passages.without_repeats(again).drop("kept").collect()
        assert sorted(tuple(r) for r in found) == sorted((i, *expected[i]) for i, _ in rows + rows[::3] + rows[:2])


def test_passage_in_most_texts_is_not_sorted_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 20)
    sizes = spark.sparkContext.accumulator(0)
    sort = repeated_passages._sorted_suffixes

    def counted(table):
        sizes.add(int(np.unique(table["bucket"].to_numpy(), return_counts=True)[1].max() > 20))
        return sort(table)

    monkeypatch.setattr(repeated_passages, "_sorted_suffixes", counted)
    draw = random.Random(6)
    noise = lambda: "".join(draw.choice("abcdefgh ") for _ in range(150))
    passage = noise()
    rows = [(i, noise() + passage + noise()) for i in range(80)] + [(100 + i, t) for i, t in made_texts(60, 2)]
    found = repeated_passages.without_repeats(frame(spark, rows)).drop("kept").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == kept_by_brute_force(rows)
    assert sizes.value == 0


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_rules_equal_python(spark):
    """All addresses and numbers are made up."""
    texts = [
        "a@b.com_c@d.com é🙂 x.y@z 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111",
        "call +1 (203) 555-1234. or 4111-1111-1111-1112, +123, 10.0.0.256 and (327) 555-3642",
        "4" * 30_000 + "a" * 30_000,
        "1234567 a@b a@b.c " * 200,
    ]
    rows = list(enumerate(texts)) + ODD
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    docs = frame(spark, rows)
    trees = personal_data.learn_trees(docs)
    found = {r.doc_id: r for r in personal_data.personal_data(docs, trees).collect()}
    for i, text in rows:
        spans = [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in patterns.items() for m in re.finditer(p, text or "") if ok(m[0], re.sub("[^0-9]", "", m[0]))]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[i].spans.split(",")) | {""}
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs, trees).collect()}
    assert clean[0].startswith("[email][email] é🙂") and clean[900] is None and clean[903] == "one"
    assert personal_data.personal_data(empty(spark)).count() == 0


def test_numbers_without_country_code_are_found(spark):
    """All addresses and numbers are made up. Most phone numbers lack the sign that the rule needs."""
    draw = random.Random(8)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    rows, phones = [], {}
    for i in range(600):
        phone = f"({digits(3)}) 555-{digits(4)}"
        before = f"on 20{digits(2)}-1{digits(1)}-2{digits(1)} id x{digits(9)}f call " + "+1 " * (i % 6 == 0)
        rows.append((i, f"{before}{phone} or write to ab{i}@mail.example.com today"))
        phones[i] = f"phone:{len(before) - 3 * (i % 6 == 0)}:{len(before) + len(phone)}"
    found = {r.doc_id: r.spans.split(",") for r in personal_data.personal_data(frame(spark, rows)).collect()}
    assert all(len(found[i]) == 2 and found[i][1] == phones[i] for i in phones)


def test_boosted_trees_learn_a_rule():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 10, (400, len(personal_data.FEATURES))).astype(float)
    real = (x[:, 1] > 4) & (x[:, 3] < 7)
    trees = personal_data.fit_trees(x, real)
    margin = sum(personal_data._apply(t, x) for t in trees.trees)
    assert ((margin >= trees.threshold) == real).mean() > 0.97
    assert personal_data.fit_trees(x, real | True).threshold == np.inf


def test_quality_counts_equal_python(spark):
    rows = made_texts(40, 4) + ODD + [(910, "a b c a b c\n\nsame line\nsame line\n*$ é"), (911, "\n".join(["w x"] * 40))]
    found = {r.doc_id: r for r in quality.quality_verdicts(frame(spark, rows), quality.fit_quality(pa.table({"label": pa.array([], pa.int64()), "text": pa.array([], pa.string())}))).collect()}
    for i, text in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j + k for j in range(len(words) - 2) if triples[tuple(words[j : j + 3])] > 1 for k in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels


def test_held_out_accuracy(spark, labelled):
    from stress_signals.llm.samples import id_fold

    docs, labels = labelled
    learn = id_fold(5) != 0
    held = docs.where(~learn)
    scores = toxicity.toxicity_scores(held, toxicity.learn_toxicity(docs.where(learn), labels.where(learn))).join(labels, "doc_id").toPandas()
    assert (scores.predicted == scores.toxic).mean() > 0.97
    names = language.identify_languages(held, docs.where(learn)).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (names.lang_pred == names.lang).mean() > 0.97
    kept = quality.classify_quality(docs, labels.where(learn)).join(labels.where(~learn), "doc_id").where("NOT base_failed").toPandas()
    assert (kept.kept == (kept.quality == 1)).mean() > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = frame(spark, [*ODD, (1, "123 !")])
    sample = pa.table({"label": ["xx", "yy"], "text": ["one two three", "un deux trois"]})
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, language.fit_languages(sample)).collect()}
    assert found[900] == found[901] == found[1] == "und" and found[903] == "xx"


def test_automaton_parses_into_longest_matches():
    text = "abracadabra"
    automaton = language.SuffixAutomaton(text)
    parts = {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    for word in ("abrab", "cadcad", "dabracx", "a"):
        count, start = 0, 0
        while start < len(word):
            end = start + 1
            while end < len(word) and word[start : end + 1] in parts:
                end += 1
            count, start = count + 1, end
        assert automaton.phrases(["", word, "a"]).tolist() == [1, count, 1]


def test_features_are_counted_by_texts_that_hold_them():
    texts = pa.chunked_array([["red fish", "red red bird", None, "", "blue fish"] * 3])
    keys, counts = toxicity._text_counts(texts, 6)
    held = Counter(h for found in toxicity._each_text(texts) for h in set(found.tolist()))
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == {h: n for h, n in held.items() if n >= 6}
    assert len(keys)


@pytest.mark.parametrize("text", ["", "b", "bad", "a bad text é", "ba" * 300])
def test_scores_do_not_depend_on_the_texts_around(text):
    draw = np.random.default_rng(3)
    model = quality.QualityModel(draw.normal(size=2 << quality.BITS).astype(np.float32), 0.1, 1.0, 0.0)
    around = ["bad ", text, None, text, "d" * 50, text]
    alone = quality._margins(next(quality.text_blocks(pa.array([text]))), model)
    together = quality._margins(next(quality.text_blocks(pa.array(around))), model)
    assert (together[[1, 3, 5]] == alone[0]).all()
    block, single = (toxicity._lower(next(toxicity.text_blocks(pa.array(t)))) for t in (around, [text]))
    found = sorted(h for hashes, at in toxicity._occurrences(block) for h in hashes[block.row_of(at) == 3])
    assert found == sorted(h for hashes, _ in toxicity._occurrences(single) for h in hashes)


def test_languages_without_letters_are_not_learned():
    sample = pa.table({"label": ["en", "en", "none"], "text": ["the cat sat", "on the mat", "12 34"]})
    assert list(language.fit_languages(sample)) == ["en"]
