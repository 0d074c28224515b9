"""Token alignment, fingerprints and hard negatives against brute force, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtally.llm.alignment import align_tokens, alignment_report
from adtally.llm.fingerprints import GRAM, WINDOW, fingerprint, likeness
from adtally.llm.hard_negatives import hard_negatives

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
#: NULL, empty, blank, marks of both vocabularies, other scripts, long, repeated.
ODD = [None, "", " ", "\n\n", "  two  spaces ", "▁ mark", "an <|endoftext|> and </s>", "é漢字😀 K", "word " * 2000, "same", "same"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ODD + ["".join(pick.choice("ab the'sé漢\n 12.,|") for _ in range(pick.choice([3, 40, 400]))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")


def _brute_groups(texts):
    """Groups of each text as (A ids, B ids), from both libraries and their tokens' byte lengths."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    length = lambda piece: 1 if re.fullmatch("<0x..>", piece) else len(piece.replace("▁", " ").encode())
    out = []
    for text in texts:
        groups = []
        if text and "▁" not in text:
            a_left = [(i, len(a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]  # one letter a byte
            b_left = [(i, length(b.id_to_piece(i))) for i in b.encode(text)]
            while a_left:
                some, ahead = ([], []), 0
                while not some[0] or ahead:
                    side = ahead > 0
                    i, n = (b_left if side else a_left).pop(0)
                    some[side].append(i)
                    ahead += -n if side else n
                groups.append(some)
        out.append(groups)
    return out


def test_alignment_equals_walk_by_bytes(docs, texts):
    want = _brute_groups(texts)
    counts = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    got = {r.doc_id: r for r in alignment_report(docs, A, B).collect()}
    assert len(got) == len(texts)
    for i, groups in enumerate(want):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in some) for some in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        row = got[i]
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (row.n_a, row.n_b) == tuple(sum(len(some[side]) for some in groups) for side in (0, 1))
        assert row.n_groups == row.n_links == len(groups)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_alignment_keeps_ids_and_cuts(spark):
    row = spark.createDataFrame([("one two",)], "text string").select(align_tokens(F.col("text"), A, B).alias("x")).first().x
    assert len(row.a) == row.a_ends[-1] and len(row.b) == row.b_ends[-1]


def test_alignment_of_empty_table(docs):
    assert alignment_report(docs.limit(0), A, B).count() == 0


def _brute_winnow(words):
    """Places kept: the rightmost smallest hash of each window. Hashes come from Spark, so only order is checked."""
    keep = []
    for at in range(max(1, len(words) - WINDOW + 1)) if words else ():
        window = words[at:at + WINDOW]
        place = max(i for i, h in enumerate(window) if h == min(window)) + at
        if place not in keep:
            keep.append(place)
    return keep


def test_fingerprints_keep_rightmost_minima(spark, docs, texts):
    # With a window of one, every hash is kept: the input of the brute-force choice.
    rows = docs.select("doc_id", fingerprint(F.col("text"), window=1).alias("every"), fingerprint(F.col("text")).alias("kept")).collect()
    for row in rows:
        every = [x["hash"] for x in row.every]
        assert [x["position"] for x in row.every] == list(range(len(every)))
        assert [x["position"] for x in row.kept] == _brute_winnow(every)
        assert all(every[x["position"]] == x["hash"] for x in row.kept)
    assert {r.doc_id: r.kept for r in rows}[len(ODD) - 1] == {r.doc_id: r.kept for r in rows}[len(ODD) - 2]
    assert not rows[0].kept and not rows[2].kept


def test_shared_run_shares_a_fingerprint(spark):
    pick = random.Random(1)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    pairs = []
    for _ in range(40):
        run = words(GRAM + WINDOW - 1)
        pairs.append(tuple(" ".join(words(pick.randrange(30)) + run + words(pick.randrange(30))) for _ in range(2)))
    near = likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))
    assert all(r[0] > 0 for r in spark.createDataFrame(pairs, "a string, b string").select(near).collect())


@pytest.fixture(scope="module")
def vectors(spark):
    pick = np.random.default_rng(2)
    rows = [(i, int(pick.integers(3)), [int(x) for x in pick.integers(-3, 9, 6)]) for i in range(300)]
    rows += [(5, rows[5][1], rows[5][2]), (900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), (903, 1, []),
             (904, 2, [7, 7]), (905, 1, [2**40] + [0] * 5)]  # repeated, unusable, of another dimension, large
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), rows


def test_hard_negatives_equal_brute_force(vectors):
    table, rows = vectors
    usable = {i: (label, v) for i, label, v in rows if label is not None and v and None not in v}
    want = set()
    for anchor in [i for i in usable if i % 20 == 0 or i > 900]:
        label, x = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(x, v)), i, other == label) for i, (other, v) in usable.items()
                        if i != anchor and len(v) == len(x))
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -80 * minus <= -100 * s[0] <= -100 * minus][:5]
            want |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    got = hard_negatives(table.where("vec_id % 20 = 0 OR vec_id > 900"), table).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_hard_negatives_of_empty_table(vectors):
    assert hard_negatives(vectors[0].limit(0), vectors[0].limit(0)).count() == 0
