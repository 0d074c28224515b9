"""Chat formatting read back exactly, and vector search against brute force."""

import hashlib

import numpy as np

from adtally.llm.chat import chat_segments, escape, read_back, unescape
from adtally.llm.vectors import nearest_vectors


def test_escape_is_reversible():
    for text in ("<|im_end|>", r"<\|", r"<\\| a | b <", "", "<<||"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_chat_round_trip(spark):
    # Turns made up for the test, some with the template's own marks.
    turns = [(1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 0, "user", "hi"), (2, 0, "assistant", None),
             (2, 1, "us\ner", "%0A"), (None, 0, "user", "a"), (None, 1, "assistant", "b")]
    segments = chat_segments(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    out = {r[0]: r for r in read_back(segments).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert out[1]["turns_sha256"] == digest(f"user\nhi\nassistant\n{turns[0][3]}\n")
    assert out[1]["loss_sha256"] == digest(turns[0][3]) and out[1]["loss_chars"] == len(turns[0][3]) and out[1]["valid"]
    assert out[2]["turns_sha256"] == digest("assistant\n\nus\ner\n%0A\n") and not out[2]["valid"]
    assert out[None]["n_turns"] == 2 and len(out) == 3


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 16)).round(3)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    found = {}
    for r in nearest_vectors(table.where("vec_id % 50 = 0"), table, k=5, block_rows=64).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    hits = 0
    for q in range(0, 400, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:5]
        hits += len(set(expected) & set(found[q].values()))
    assert hits >= 0.9 * 40 and set(found) == set(range(0, 400, 50))
    assert list(found[50].values()) == [51, 52, 53, 54, 55]


def test_queries_are_not_broadcast(spark):
    """However small they look, neither queries nor vectors are gathered on one machine."""
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    found = nearest_vectors(table.where("vec_id % 50 = 0"), table, k=3, block_rows=32)
    assert len(found.collect()) == 6 * 3
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
