"""Conversation repair, document manifests and best-fit packing. All rows are made up for these tests."""

import itertools
import math
import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stress_signals.llm import best_fit, conversations, manifest, packing, queries, tokens


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


# ------------------------------------------------------------ conversations

SYMBOLS = [role * 4 + fault for role in range(4) for fault in range(4)]


def cheapest_audit(symbols) -> tuple[int, str]:
    """Every state with its cheapest audit so far, all written out."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def with_insertions(best):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                new = (cost + 2, audit + "I")
                best[following[state]] = min(best.get(following[state], new), new)
        return best

    for symbol in symbols:
        role, fault = "sua-"[symbol // 4], symbol % 4
        new = {}
        for state, (cost, audit) in with_insertions(best).items():
            options = [(state, cost + 3, "D")]
            if fault in (conversations.SOUND, conversations.TRUNCATED):
                cut = cost + (fault == conversations.TRUNCATED)
                options.append((following[state], cut + 2, "R"))
                if role == following[state] or (role == "s" and state == ""):
                    options.append((role, cut, "K"))
            for then, total, letter in options:
                new[then] = min(new.get(then, (math.inf, "")), (total, audit + letter))
        best = new
    best = with_insertions(best)
    return min(best[state] for state in ("", "a") if state in best)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 9)), max_size=6))
def test_runs_give_the_cheapest_first_audit(runs):
    symbols = bytes(itertools.chain.from_iterable([s] * n for s, n in runs))
    audit, cost = conversations.plan_repair(symbols)
    assert (cost, audit) == cheapest_audit(symbols)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "And"), (1, 4, "assistant", " \n"), (1, 4, "assistant", None),
        (2, None, None, "Who?"), (2, 5, "user", "Me."), (2, 5, "user", "Me."), (2, 9, "assistant", "Good."),
        (3, 0, "assistant", ""), (4, 0, "user", "Anyone?"),
        (None, 2, "system", "Rules."), (None, None, "", "x."),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    audits = conversations.audit_conversations(turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found[1] == (1, 2, 0, 1, 1, 9, "KKDDD")
    assert found[2] == (3, 0, 1, 0, 2, 6, "DKDK")
    assert found[3] == (0, 1, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 1, 4, "RR")
    assert found[4] == (0, 0, 0, 0, 0, 2, "KI")
    repaired = conversations.repaired_turns(turns, audits)
    texts = {1: "user:Hello.\nassistant:Hi!", 2: "user:Me.\nassistant:Good.", 4: "user:Anyone?\nassistant:", None: "user:x.\nassistant:Rules."}
    assert {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()} == {k: digest(v) for k, v in texts.items()}
    assert [(r.edit, r.role, r.text) for r in repaired.where("conv_id = 4").collect()][-1] == ("I", "assistant", "")
    nothing = turns.where("false")
    assert conversations.repaired_turns(nothing, conversations.audit_conversations(nothing)).count() == 0


def test_repair_of_a_long_conversation_over_many_parts(spark):
    turns = spark.range(30_000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id") % 29_000, F.lit(".")).alias("text"))
    row = conversations.audit_conversations(turns).first()
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (0, 1000, 0, 3000)
    assert row.audit == "K" * 29_000 + "D" * 1000


# ------------------------------------------------------------ manifest


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of its way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for place in range(len(run)):
                for leaf in below[start + place]:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        below = [sum(below[s : s + 3], []) for s in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[s : s + 3]) for s in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28])
def test_log_positions_find_siblings(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    levels = manifest.height(leaves)
    log = manifest.completion_log(nodes, levels)
    root, paths = plain_tree(nodes)
    steps = manifest.sibling_paths(log, leaves, levels)
    assert log[-1] == root and [[steps[k][i // 3**k] for k in range(levels)] for i in range(leaves)] == paths


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, "big", "en", i, f"text\n{i}") for i in range(7000)] + [(None, None, None, None, None), (9001, "é", "fr", 2, "ça"), (9002, "é", None, None, ""), (9002, "é", None, None, ""), (9003, "", "en", 1, "\n")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string")
    copies = manifest.document_digest(text=F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    found = manifest.document_proofs(docs, copies).collect()
    leaf = {r: digest(*("-" if r[i] is None else f"{len(str(r[i]).encode())}:{r[i]}" for i in (0, 1, 2, 3, 4))) for r in rows}
    sources = [None, "", "big", "é"]
    trees = [plain_tree([leaf[r] for r in rows if r[1] == s]) for s in sources]
    root, tops = plain_tree([t[0] for t in trees])
    expected = []
    for source, (subroot, paths), top in zip(sources, trees, tops, strict=True):
        for row, path in zip((r for r in rows if r[1] == source), paths, strict=True):
            proof = digest(*(a + b for a, b in path + top))
            expected.append((row[0], leaf[row], subroot, root, proof, row[0] is None or row[0] % 2 == 1 or "\n" not in row[4]))
    assert sorted((tuple(r)[:5] + (r.verified,) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.verified == (r.folded_root == root) for r in found)
    assert manifest.document_proofs(docs.where("false")).count() == 0


# ------------------------------------------------------------ tokens and packing

ODD_TEXTS = {500: "<|endoftext|>  a\n\n x", 501: None, 502: "", 503: " " * 1_000_000 + "x", 504: "\n \t" * 5000 + "é🙂<|endoftext|>"}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))


def test_ids_equal_the_library(tokenizer):
    own = tokens.BytePairTokenizer(queries.vocabulary())
    for text in ODD_TEXTS.values():
        assert own.document_ids(text).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("group", [best_fit.GROUP, 40])
def test_best_fit_round_trip(spark, tokenizer, group):
    texts = {i: "word é " * (37 * i % 900) for i in range(300)} | ODD_TEXTS
    docs = spark.createDataFrame([(*t, 0) for t in texts.items()], "doc_id long, text string, length int").repartition(8)
    pieces = best_fit.pack_best_fit(docs, queries.vocabulary(), group=group).toPandas()
    for doc, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert list(own.piece) == list(range(len(own))) and list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert (own.length[own.piece > 0] == 2048).all()
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048 and (own.filled == own.length.sum()).all()
    assert set(pieces.doc_id) == set(texts)
    least = math.ceil(pieces.length.sum() / 2048)
    assert pieces.sequence_id.nunique() <= least * (1.02 if group > 40 else 1.05) + 1
    assert best_fit.pack_best_fit(docs.where("false"), queries.vocabulary()).count() == 0


def test_column_generation_packs_odd_texts(spark, tokenizer):
    docs = spark.createDataFrame(list(ODD_TEXTS.items()), "doc_id long, text string")
    found = packing.pack_documents(docs, queries.vocabulary()).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in ODD_TEXTS.items()}
