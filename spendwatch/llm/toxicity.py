"""Toxicity by multiple-instance learning.

Labels exist for whole documents only. Each sentence gets a logistic score, the
sentence scores combine to the document's by noisy-or (a document is toxic when
at least one sentence is), and the document labels train the sentence scores.
The trained model therefore also says which sentences are at fault.

Features are hashed words and word beginnings of a sentence, so inflected forms
of a stem share what is learned about it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SENTENCE_END = re.compile(r"[.!?]+\s+|\n+")
WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)
BUCKETS = 1 << 18
CACHED_WORDS = 200_000
FEATURES = pa.list_(pa.list_(pa.int32()))
REPORT = "struct<score double, sentences array<struct<position int, score double, text string>>>"


def _word_features(word: str) -> set[int]:
    parts = [word] + [word[:n] + "*" for n in STEMS if len(word) >= n]
    return {zlib.crc32(p.encode()) % BUCKETS for p in parts}


def sentence_features(text: str) -> list[list[int]]:
    """Hashed features of each sentence that has words."""
    words = (set(WORD.findall(s)) for s in SENTENCE_END.split(text.lower()))
    return [sorted(set().union(*map(_word_features, w))) for w in words if w]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the sentence score; a sentence without known features scores ``sigmoid(bias)``."""

    weights: np.ndarray
    bias: float

    def word_scorer(self):
        """Function from word to its share of a sentence's logit, remembering the words of a task."""
        known: dict[str, float] = {}
        weights = self.weights.tolist()

        def score(word: str) -> float:
            if (w := known.get(word)) is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                w = known[word] = sum([weights[f] for f in _word_features(word)])
            return w

        return score


def fit(documents: pa.ListArray, toxic: list[int], rounds: int = 80, rate: float = 0.15, decay: float = 1e-4,
        min_documents: int = 10) -> ToxicityModel:
    """Fit the sentence weights to document labels by gradient steps on the noisy-or likelihood.

    ``documents`` holds, for each document, the list of its sentences' features. Features
    found in fewer than ``min_documents`` documents get no weight. Classes
    weigh the same. Without documents of both classes every score is the
    share of toxic ones.
    """
    y = np.asarray(toxic, np.float64)
    share = float(y.mean()) if len(y) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -8.0 if share < 0.5 else 8.0)
    seen = np.zeros(BUCKETS, np.int64)
    for i in range(len(documents)):
        seen[np.unique(documents[i:i + 1].flatten().flatten().to_numpy())] += 1
    sentences = documents.flatten()
    sentence_doc = np.repeat(np.arange(len(y), dtype=np.int32), pc.list_value_length(documents).to_numpy(zero_copy_only=False))
    lengths = pc.list_value_length(sentences).to_numpy(zero_copy_only=False)
    features = sentences.flatten().to_numpy()
    usable = (seen >= min_documents)[features]
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[usable]
    features = features[usable]
    del documents, sentences, usable
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    w, bias = np.zeros(BUCKETS), -4.0
    moment, spread = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, rounds + 1):
        u = np.clip(np.bincount(owner, w[features], len(lengths)) + bias, -30, 30)
        p = 1 / (1 + np.exp(-u))
        clean = np.exp(np.bincount(sentence_doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        pull = np.where(y > 0, clean / np.maximum(1 - clean, 1e-9), -1.0) * weight
        slope = p * pull[sentence_doc]
        grad = np.append(np.bincount(features, slope[owner], BUCKETS), slope.sum()) / len(y) - decay * np.append(w, 0)
        moment = 0.9 * moment + 0.1 * grad
        spread = 0.99 * spread + 0.01 * grad**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, bias = w + move[:-1], bias + move[-1]
    return ToxicityModel(w.astype(np.float32), float(bias))


def _feature_column(text: Column) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sentence_features(t or "") for t in batch.to_pylist()], FEATURES)

    return arrow_udf(run, "array<array<int>>")(text)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic",
          per_class: int = 3000) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents: ``per_class`` of each class, by hash of the id.

    Labels other than 0 and 1 are ignored; a document labelled both ways counts
    as toxic. Of rows that share an id the smallest text is taken.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isin(0, 1))
             .groupBy(F.col(doc_id).alias("_id")).agg(F.max(toxic).cast("int").alias("_toxic")))
    pick = [known.where(F.col("_toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(pick[0].unionAll(pick[1]))
    texts = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(chosen, "_id")
             .groupBy("_id", "_toxic").agg(F.min("_text").alias("_text")))
    rows = texts.orderBy("_id").select("_toxic", _feature_column(F.col("_text")).alias("_features")).toArrow()
    toxic_ones, parts = rows["_toxic"].to_pylist(), rows["_features"].chunks or [pa.array([], FEATURES)]
    del rows
    model = fit(pa.concat_arrays(parts), toxic_ones)
    del parts
    pa.default_memory_pool().release_unused()
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of the document's ``score`` (0 to 1) and its offending ``sentences``.

    Sentences with a score of 0.5 or more are listed with their position and
    text. Null, empty and wordless texts have no sentence and score 0.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word = model.word_scorer()
        for batch in batches:
            out = []
            for value in batch:
                clean, found = 1.0, []
                for at, sentence in enumerate(SENTENCE_END.split((value.as_py() or ""))):
                    if words := set(WORD.findall(sentence.lower())):
                        p = 1 / (1 + math.exp(-min(max(sum(map(word, words)) + model.bias, -30.0), 30.0)))
                        clean *= 1 - p
                        if p >= 0.5:
                            found.append({"position": at, "score": p, "text": sentence})
                out.append({"score": 1 - clean, "sentences": found})
            yield pa.array(out, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
                [("position", pa.int32()), ("score", pa.float64()), ("text", pa.string())])))]))

    return arrow_udf(run, REPORT)(text)
