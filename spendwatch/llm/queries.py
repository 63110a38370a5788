"""The corpus operators applied to the relations of a data folder.

Each function takes ``(spark, data_dir)`` and works on every row and whole
texts. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.llm import chunked_bpe, licences, lines, mixing, personal, repeats, simhash, token_files, vector_graph
from spendwatch.llm import toxicity as tox
from spendwatch.llm.storage import stored_table
from spendwatch.session import new_work_dir
from spendwatch.sources.tables import read_table

#: Documents whose id hashes to 0 of this many are held out from training.
FOLDS = 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is held out from training: by a hash of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tox.ToxicityModel:
    """The model trained on the labelled documents that are not held out."""
    return tox.train(docs, labels.where(~held_out()))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the corpus's token files, and a checksum of its ids as read back from them."""
    path = new_work_dir(spark, "token-files")
    docs = _documents(spark, data_dir, "doc_id", "text")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the sentences at fault."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         tox.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.sentences")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    kept = lines.drop_common_lines(_documents(spark, data_dir, "doc_id", "text"))
    return kept.select("doc_id", "line_report.n_lines", "line_report.n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.group_near_copies(_documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix whose sources keep to their target weights."""
    mixed = mixing.interleave(_documents(spark, data_dir, "doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix.slot", "mix.block", "mix.offset")


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    ids = _documents(spark, data_dir, "doc_id", "text").select("doc_id", chunked_bpe.encoded(F.col("text"), path).alias("ids"))
    back = ids.select("doc_id", "ids", chunked_bpe.decoded(F.col("ids"), path).alias("text"))
    return back.select("doc_id", chunked_bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return vector_graph.link_vectors(read_table(spark, data_dir, "embeddings"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the sentences that show them."""
    found = _documents(spark, data_dir, "doc_id", "text").select("doc_id", licences.licences(F.col("text")).alias("found"))
    return found.select("doc_id", F.array_sort(F.array_distinct("found.licence")).alias("licences"), "found")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    cut = repeats.without_repeats(_documents(spark, data_dir, "doc_id", "text"))
    return cut.select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what plain patterns find, and all spans."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    proposed = stored_table(docs.select("doc_id", personal.proposals(F.col("text")).alias("spans")), "proposals")
    found = proposed.select("doc_id", personal.train(proposed).accepted(F.col("spans")).alias("spans"))
    sure = F.filter("spans", lambda s: s["sure"])
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(sure).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def _written(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
