"""Near-duplicates, mixing, search, fingerprints and the pipeline against plain versions."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import components, jobs, mixing, near_duplicates, syncmers, top_k
from tests.conftest import data_dir

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_edit_distance():
    draw = random.Random(3)
    first, second, limits = [], [], []
    for _ in range(300):
        a = [draw.randint(2, 20) for _ in range(draw.randint(0, 50))]
        b = list(a)
        for _ in range(draw.randint(0, 12)):
            at = draw.randint(0, len(b))
            b[at : at + draw.randint(0, 1)] = [draw.randint(2, 20)] * draw.randint(0, 1)
        first.append(np.array(a, dtype=np.uint64))
        second.append(np.array(b, dtype=np.uint64))
        limits.append(draw.randint(0, 15))
    found = near_duplicates.edits_within(first, second, np.array(limits))
    assert found.tolist() == [_edits(a, b) <= k for a, b, k in zip(first, second, limits)]


def test_near_copies_meet_and_others_stay_apart(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    rows, groups = [], {}
    for group in range(40):
        text = draw.choices(words, k=draw.choice([8, 60, 400]))
        for copy in range(draw.choice([1, 2, 5])):
            changed = list(text)
            if copy and len(text) >= 60:
                changed[draw.randrange(len(text))] = "changed"
            rows.append((len(rows) + 100, " ".join(changed)))
            groups[rows[-1][0]] = group
    passage = " ".join(draw.choices(words, k=60))
    for _ in range(5):
        rows.append((len(rows) + 100, passage + " " + " ".join(draw.choices(words, k=60))))
        groups[rows[-1][0]] = rows[-1][0]
    rows += [(1, None), (2, None), (3, ""), (4, ""), (5, "One two."), (6, "one TWO")]
    groups |= {1: "a", 2: "b", 3: "c", 4: "c", 5: "d", 6: "d"}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("cluster_id", F.lit("own"))
    found = dict(near_duplicates.near_duplicate_groups(docs).collect())
    first = {}
    for key in sorted(groups):
        first.setdefault(groups[key], key)
    assert found == {key: first[group] for key, group in groups.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(first)


def test_copies_meet_among_many_texts_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 150)
    passage, rows = [f"p{i}" for i in range(225)], []
    for group in range(200):
        own = [f"g{group}w{i}" for i in range(75)]
        # every run of five words outside the passage differs between the two copies
        changed = [f"x{word}" if i % 5 == 0 else word for i, word in enumerate(own)]
        rows += [(2 * group, " ".join(passage + own)), (2 * group + 1, " ".join(passage + changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = [set(near_duplicates.sketch(words)) for words in near_duplicates.word_hashes(pa.array([t for _, t in rows]))]
    meet = [bool(keys[key] & keys[key ^ 1]) for key, _ in rows]
    assert sum(meet) > 0.9 * len(rows)
    found = dict(near_duplicates.near_duplicate_groups(docs).collect())
    assert found == {key: key - key % 2 for key, _ in rows}


def _copies_among_common_phrases():
    """Pairs of texts with half their words in common with all others; 18 of 100 words differ in a pair."""
    draw, rows = random.Random(6), []
    phrases = [f"p{i}" for i in range(50)]
    for group in range(150):
        own = [f"g{group}w{i}" for i in range(50)]
        changed = list(own)
        for i in draw.sample(range(50), 18):
            changed[i] = f"x{own[i]}"
        rows += [(2 * group, " ".join(phrases + own)), (2 * group + 1, " ".join(phrases + changed))]
    return rows


def test_no_copy_is_given_up_in_a_bucket_of_many_texts(spark):
    docs = spark.createDataFrame(_copies_among_common_phrases(), "doc_id long, text string")
    found = dict(near_duplicates.near_duplicate_groups(docs).collect())
    assert found == {key: key - key % 2 for key in range(300)}


def test_pipeline_keeps_one_of_each_pair_among_common_phrases(spark):
    docs = spark.createDataFrame(_copies_among_common_phrases(), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir("sf0.001"))
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(0, 300, 2))


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_similar_texts_share_one_of_their_rarest_words(similarity):
    draw = np.random.default_rng(8)
    counts = draw.integers(0, 5, 64)
    for _ in range(300):
        words = draw.integers(1, 40, draw.integers(1, 80), dtype=np.uint64)
        copy = words.copy()
        edits = int(len(words) * (1 - similarity) + 1e-9)
        copy[draw.choice(len(words), edits, replace=False)] = draw.integers(1, 40, edits, dtype=np.uint64)
        first, second = (near_duplicates.rarest_words(text, counts, similarity) for text in (words, copy))
        assert set(first) & set(second)


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.9, 0.95])
@pytest.mark.parametrize("length", [100, 400, 1500])
def test_copies_with_scattered_edits_share_a_sketch(similarity, length):
    draw = np.random.default_rng(length)
    met = 0
    for _ in range(200):
        words = draw.integers(1, 1 << 62, length, dtype=np.uint64)
        copy, edits = words.copy(), round(length * (1 - similarity))
        copy[draw.choice(length, edits, replace=False)] = draw.integers(1, 1 << 62, edits, dtype=np.uint64)
        met += bool((near_duplicates.sketch(words) == near_duplicates.sketch(copy)).any())
    assert met >= 0.9 * 200


def test_texts_without_spaces_meet(spark):
    draw = random.Random(12)
    rows = []
    for first, last in [(0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E30)]:
        text = [chr(draw.randint(first, last)) for _ in range(2000)]
        changed = [*text[:700], "x", *text[701:]]
        other = [chr(draw.randint(first, last)) for _ in range(2000)]
        rows += [(len(rows) + i, "".join(t)) for i, t in enumerate([text, changed, other])]
    found = dict(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {key: key - (key % 3 == 1) for key in range(9)}
    mixed = near_duplicates.word_hashes(pa.array(["ab\u4e2d\u6587cd e", "ab \u4e2d \u6587 cd e", None, "\u4e2d"]))
    assert [len(words) for words in mixed] == [5, 5, 0, 1] and (mixed[0] == mixed[1]).all()


def test_word_profiles_never_exceed_the_edit_distance():
    draw = random.Random(5)
    texts = [[draw.randint(0, 9) for _ in range(draw.randint(1, 30))] for _ in range(30)]
    counts = np.array([np.bincount(text, minlength=10) for text in texts])
    for most in (2, 255):
        bound = near_duplicates.least_edits_by_profile(np.minimum(counts, most).astype(np.uint8))
        assert all(bound[i, j] <= _edits(a, b) for i, a in enumerate(texts) for j, b in enumerate(texts))


def test_components_of_a_chain(spark):
    chain = [(i + 1, i) for i in range(60)] + [(100, 101)]
    found = components.components(spark.createDataFrame(chain, "a long, b long"))
    assert dict(found.collect()) == {i: 0 for i in range(1, 61)} | {101: 100}


def test_targets_share_everything_below_the_limit():
    sizes = {"a": 10, "b": 1000, "c": 0, None: 500}
    weights = mixing.cyclic_weights(list(sizes), (5, 2, 1))
    assert weights == {"a": 5, "b": 2, "c": 1, None: 5}
    targets = mixing.target_sizes(sizes, weights)
    assert targets["a"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets[None] / targets["b"] == pytest.approx(2.5)
    assert mixing.target_sizes({"a": 0}, {"a": 5}) == {"a": 0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    found = jobs.source_mix(spark, data_dir("sf0.01"))
    by_source = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(row["taken"] - row["target"]) < 0.05 * row["target"] for row in by_source)
    assert found.filter("taken > 3 * size").isEmpty()
    assert found.exceptAll(jobs.source_mix(spark, data_dir("sf0.01"))).isEmpty()
    docs = spark.createDataFrame([(1, "a b", None, None, 3), (2, None, None, "s", 0)], DOC).withColumn("rate", F.lit(9))
    assert mixing.mix(docs).collect() == [(1, "a b", None, None, 3, 9)]


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.integers(-3, 4, (700, 8)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [None] * 8), (951, [float("nan")] * 8), (952, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, e array<double>")
    found = top_k.top_k(table.withColumn("vector", top_k.quantized(F.col("e"))), F.col("vec_id") % 50 == 0, 5)
    whole = np.floor(vectors * 256)
    wanted = []
    for query in range(0, 700, 50):
        score = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != query][:5]
        wanted += [(query, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == wanted


def test_fingerprints_keep_runs_with_an_extreme_word(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "SHORT_TEXT", 0)
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefghij", k=draw.randint(0, 40))) for _ in range(50)] + [None, "", "a\nb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = dict(rows.select("id", F.size(syncmers.anchors(F.col("text")))).collect())
    letters = spark.createDataFrame([(c,) for c in [*"abcdefghij", ""]], "w string")
    value = dict(letters.select("w", F.xxhash64("w")).collect())
    for i, text in enumerate(texts):
        hashes = [value[w] for w in (text or "").replace("\n", " ").split(" ")]
        runs = [hashes[j : j + 5] for j in range(len(hashes) - 4)]
        assert found[i] == max(1, sum(min(r) in (r[0], r[-1]) for r in runs))


def test_fingerprints_show_every_shared_half(spark, tmp_path):
    draw = random.Random(10)

    def text(letters, size, word):
        return "".join(" " if word and i % word == word - 1 else draw.choice(letters) for i in range(size))

    han = [chr(c) for c in range(0x4E00, 0x5E00)]
    texts = [text("abcdefghijklmnopqrst", size, word) for size in (20, 21, 60, 299, 300, 301, 900) for word in (0, 3, 17)]
    texts += [text(han, size, 0) for size in (20, 400, 3000)] + [None, "", "ab"]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.withColumn("row", F.lit(1)).withColumn("range", F.lit(2)).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row for row in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(texts):
        own, following = own or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert found[i]["n_chars"] == len(own)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["near_edited"] > 0 or len(own) < 20
        assert found[i]["near_next"] < 0.1 or own == following


@pytest.mark.parametrize("range_rows", [1, 7, 2000])
def test_next_row_follows_the_key_across_ranges(spark, monkeypatch, range_rows):
    monkeypatch.setattr(syncmers, "RANGE_ROWS", range_rows)
    draw = random.Random(9)
    keys = list({draw.randint(-(1 << 62), 1 << 62) for _ in range(60)})
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string").withColumn("place", F.lit(0))
    following = syncmers.with_next(rows, "doc_id", ["text"])
    assert following.columns == [*rows.columns, "next_text"]
    found = {r["doc_id"]: r["next_text"] for r in following.collect()}
    ordered = sorted(keys)
    assert found == {k: str(n) for k, n in zip(ordered, ordered[1:] + ordered[:1])}
    assert syncmers.with_next(rows.limit(0), "doc_id", ["text"]).isEmpty()


def test_pipeline_keeps_columns_and_drops_what_stages_reject(spark):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    for name, function in corpus_pipeline.STAGES:
        result = corpus_pipeline.stage(function(spark, docs, tables), f"test-{name}")
        if name != "pieces":
            assert result.columns == docs.columns
        if name in ("language_id", "quality", "near_duplicates"):
            assert 0.7 * docs.count() < result.count() < docs.count() or name == "language_id"
        docs = result
    assert docs.filter("n_pieces = 0").isEmpty() and docs.count() > 300
