"""Token counts and pieces equal those of the public libraries on generated texts."""

import os
import random
import time
import tracemalloc

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm import jobs, pieces, token_counts

ALPHABET = ["the", "ing", "a", "b", "é", "日", "😀", " ", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "-", "'s", "0", "▁", "\0", "<|endoftext|>"]


def _texts(count: int) -> list[str | None]:
    draw = random.Random(5)
    made = ["".join(draw.choices(ALPHABET, k=draw.randint(0, 40))) for _ in range(count)]
    return [None, "", " ", "-" * 300, " " * 77 + "x" + " " * 50, "no_space" * 3000, *made]


def test_token_counts_equal_whole_text_encoding(spark):
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    texts = _texts(3000)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    with open(path, encoding="utf-8") as file:
        counted = rows.select("id", token_counts.count_tokens(F.col("text"), file.read())).collect()
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert {row[0]: row[1] for row in counted} == {i: len(e) for i, e in enumerate(whole)}


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = pieces.read_vocabulary(path)
    texts = _texts(3000)
    ids, ends = pieces.Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == library.encode(text or ""), repr(text)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    coded = rows.withColumn("ids", pieces.encode(F.col("text"), vocabulary))
    back = coded.select("text", pieces.decode(F.col("ids"), vocabulary).alias("back")).collect()
    assert all((row["text"] or "").replace("▁", " ") == row["back"] for row in back)


def test_long_texts_without_spaces_are_encoded_like_the_library_in_bounded_time_and_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = pieces.Encoder(pieces.read_vocabulary(path))
    draw = random.Random(7)
    texts = {
        "dashes": "-" * (4 << 20),
        "letters": "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=1 << 20)),
        "mixed": "".join(draw.choices("日本語字한글абв12aAé😀_", k=200_000)),
        "near words": "the" * 5000 + "🦄" + "inging" * 5000,
    }
    for name, text in texts.items():
        tracemalloc.start()
        started = time.monotonic()
        ids, _ = encoder.encode(pa.array([text]))
        took, (_, peak) = time.monotonic() - started, tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert ids.tolist() == library.encode(text), name
        assert took < 60 and peak < 600 << 20, (name, took, peak >> 20)


def test_pieces_job_returns_ids_and_round_trips_of_all_documents(spark, tmp_path):
    texts = [None, "", "two words", "a▁b", "x" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row for row in jobs.document_pieces(spark, str(tmp_path)).collect()}
    assert [found[i]["round_trip"] for i in range(5)] == [True, True, True, False, True]
    assert found[0]["piece_ids"] == found[1]["piece_ids"] == []
    assert all(row["n_pieces"] == len(row["piece_ids"]) for row in found.values())
