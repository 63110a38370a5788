"""Byte-pair encoding against the tokenizers library on made-up texts."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from spendwatch.llm import chunked_bpe, words
from spendwatch.llm.storage import stored_table

BYTE, WORD = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts():
    rng = random.Random(7)
    passage = " ".join(rng.choice(["alpha", "beta", "Gamma,", "delta's", "é", "12"]) for _ in range(600))
    texts = ["", " ", "  a  b", "a\n\n b  c \n d <|endoftext|> x<|endoftext|>", "it's 'll  we\x1c!\x1c x \x85 y",
             "é ́ ÅÅ Σας ΣΑΣ", "日本語 テキスト" * 50, "\t\tx = 1\r\n   y" * 30, "a" * 3000, passage, "new start " + passage,
             "Straße, ÉTÉ: naïve! ŒUVRE ÿ Ÿ ª º µ İ"]
    letters = [*" \n\t  ab'sé!1", chr(0x1C), chr(0x85), chr(0x301)]
    return texts + ["".join(rng.choices(letters, k=300)) for _ in range(300)]


@pytest.mark.parametrize("path, encoder", [(BYTE, words.WordEncoder), (WORD, words.WordEncoder), (BYTE, chunked_bpe.ChunkEncoder)])
def test_ids_equal_the_tokenizers(path, encoder):
    expected, own = words.load_tokenizer(path), encoder(path)
    for text in odd_texts():
        assert np.frombuffer(own.encode(text), f"<u{getattr(own, 'width', 4)}").tolist() == expected.encode(text, add_special_tokens=False).ids


def test_a_full_word_memory_changes_nothing():
    small, full = words.WordEncoder(WORD, words=5), words.WordEncoder(WORD)
    assert [small.encode(t) for t in odd_texts()] == [full.encode(t) for t in odd_texts()]


def test_a_disagreeing_join_is_encoded_anew(monkeypatch):
    """With chunks cut inside words, joins must be repaired."""
    monkeypatch.setattr(chunked_bpe, "cut_points", lambda data: np.flatnonzero(data[:-1] == ord("e"))[1:])
    own, expected = chunked_bpe.ChunkEncoder(BYTE), words.load_tokenizer(BYTE)
    text = "there were eleven sleepy green bees between the trees, never agreeing; Beethoven's eel"
    assert np.frombuffer(own.encode(text), "<u4").tolist() == expected.encode(text, add_special_tokens=False).ids


def test_round_trip_with_missing_texts(spark):
    texts = [None, *odd_texts()[:12]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = df.select("doc_id", chunked_bpe.encoded(df.text, BYTE).alias("ids"))
    back = {r.doc_id: r.t for r in ids.select("doc_id", chunked_bpe.decoded(ids.ids, BYTE).alias("t")).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_encoded_documents_keep_the_stored_order(spark):
    """Later parts are larger, so that Spark reads them first."""
    rows = [(i, "en", "a" if i % 3 else "b", f"{i} " * (1 + i * i // 50)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    stored = stored_table(docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id"), "ordered")
    assert len(stored.inputFiles()) == 6
    assert [r.doc_id for r in corpus_pipeline.encode(spark, stored, "").orderBy("position").collect()] == list(range(300))
