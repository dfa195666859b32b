"""Resampling and the language model against plain Python versions.  All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.llm import context_tree, importance, jobs

TEXTS = [None, "", " \t", "Über DAS Haus-Boot 42", "word " * 30, "x" * 200 + " tail", "a\x00b A-b", "one two " * 25]


def _write(spark, path, name, rows, columns):
    spark.createDataFrame(rows, columns).write.parquet(str(path / f"{name}.parquet"))


def _features(text, longest=1):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_run_buckets_equal_those_of_a_plain_loop(longest):
    buckets, owners, words = importance.run_buckets(pa.array(TEXTS), longest)
    for i, text in enumerate(TEXTS):
        expected = sorted(zlib.crc32(run.encode()) % 10_000 for run in _features(text, longest))
        assert sorted(buckets[owners == i].tolist()) == expected and words[i] == len(_features(text))


def test_drawn_documents_equal_those_of_a_plain_loop(spark, tmp_path):
    draw = random.Random(2)
    made = [" ".join(draw.choices(["alpha", "beta", "gamma", "delta", "the"], k=draw.randint(15, 40))) for _ in range(200)]
    texts, target = TEXTS + made, ["alpha alpha beta", None]
    _write(spark, tmp_path, "documents", [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    _write(spark, tmp_path, "benchmark", list(enumerate(target)), "item_id long, text string")
    count = [Counter(zlib.crc32(f.encode()) % 10_000 for t in side for f in _features(t)) for side in (texts, target)]
    total = [sum(side.values()) for side in count]

    def gain(feature):
        s, t = (side[zlib.crc32(feature.encode()) % 10_000] for side in count)
        return math.floor(1000 * math.log((t + 1) * (total[0] + 10_000) / ((s + 1) * (total[1] + 10_000))))

    expected = {}
    for i, text in enumerate(texts):
        features = _features(text)
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(eligible[: 10 * len(eligible) // 100], 1):
        expected[i][3] = rank
    found = jobs.documents_like_benchmark(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: list(r)[1:] for r in found} == expected and len(found) == len(texts)


def test_kth_least_counts_repeats_and_ties(spark):
    draw = random.Random(1)
    keys = [(draw.randint(0, 30), draw.randint(0, 5)) for _ in range(500)]
    rows = spark.createDataFrame(keys, "a long, b long")
    for k in (1, 2, 250, 499, 500):
        assert importance.kth_least(rows, ["a", "b"], k) == sorted(keys)[k - 1]
    assert importance.kth_least(rows, ["a", "b"], 501) is None


def _sequential(training, scored):
    """Code the training bits one after another with a context tree of exact fractions, then
    give the log10 probability of each word in ``scored`` with the tree as it is."""
    nodes = {}

    def walk(word, learn):
        total = Fraction(1)
        data = word + b" "
        for i in range(1, len(data)):
            context = data[max(0, i - context_tree.DEPTH) : i]
            context = context.rjust(context_tree.DEPTH, b"\0")[::-1]
            for k in range(8):
                bit, so_far = data[i] >> (7 - k) & 1, (256 | data[i]) >> (8 - k)
                path = [nodes.setdefault((context[:d], so_far), [0, 0, Fraction(1), Fraction(1)]) for d in range(context_tree.DEPTH + 1)]
                before = path[0][3]
                saved = [list(node) for node in path]
                for depth in reversed(range(len(path))):
                    node = path[depth]
                    node[2] *= Fraction(2 * node[bit] + 1, 2 * (node[0] + node[1] + 1))
                    node[bit] += 1
                    if depth == len(path) - 1:
                        node[3] = node[2]
                    else:
                        others = saved[depth][3] * 2 - saved[depth][2]
                        node[3] = (node[2] + others * path[depth + 1][3] / saved[depth + 1][3]) / 2
                total *= path[0][3] / before
                if not learn:
                    for node, old in zip(path, saved):
                        node[:] = old
        return math.log10(total)

    for word in training:
        walk(word, True)
    return [walk(word, False) for word in scored]


def test_word_scores_equal_sequential_context_tree_weighting(spark):
    counts = {b"\x00ab": 3, b"\x01abab": 1, b"\x00b": 2, b"\x00\xff": 1, b"\x00abcabcab": 0, b"\x02zz": 0}
    rows = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    found = {bytes(r["word"]): r["log10p"] for r in context_tree.word_scores(rows).collect()}
    training = [word for word, n in counts.items() for _ in range(n)]
    assert np.allclose([found[word] for word in counts], _sequential(training, counts), atol=1e-9)


def test_language_model_counts_tokens_and_prefers_the_language_it_knows(spark, tmp_path):
    draw = random.Random(6)
    known, other = (["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(60)] for letters in ("aeinrst", "bkpquvwz"))
    texts = TEXTS + [" ".join(draw.choices(known, k=50)) for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)]
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    strange = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 5 == 1)
    rows.append((strange, " ".join(draw.choices(other, k=50))))
    _write(spark, tmp_path, "documents", rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in jobs.document_probabilities(spark, str(tmp_path)).collect()}
    assert sorted(found) == [i for i, _ in rows] and {i for i, r in found.items() if r["held_out"]} == held_out | {strange}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in rows}
    count = Counter(w for i, words in tokens.items() if not found[i]["held_out"] for w in words)
    size = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (size + 0.5 * (len(count) + 1))) for w in words)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(count[w] > 0 for w in words), size)
        assert abs(row["base_score"] - base) < 1e-6 and row["score"] < 0
    usual = [found[i]["bits_per_byte"] for i in held_out if len(tokens[i]) == 51]
    assert max(usual) + 1 < found[strange]["bits_per_byte"]


def test_new_jobs_return_nothing_for_empty_tables(spark, tmp_path):
    _write(spark, tmp_path, "documents", [], "doc_id long, text string")
    _write(spark, tmp_path, "benchmark", [], "item_id long, text string")
    _write(spark, tmp_path, "embeddings", [], "vec_id long, embedding array<float>")
    for job in (jobs.document_probabilities, jobs.documents_like_benchmark, jobs.whitened_vectors):
        assert job(spark, str(tmp_path)).count() == 0
