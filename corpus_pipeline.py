"""From raw documents to mixed, tokenised training text.

``STAGES`` lists the steps. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last return the columns of the documents. ``run`` applies
them in order and writes every stage's result to the shared checkpoint folder,
so a lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.llm import chunked_bpe, lines, mixing, queries, simhash, toxicity
from spendwatch.llm.storage import stored_position, stored_table
from spendwatch.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = queries.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the lines that others repeat; ``n_chars`` follows the new text."""
    kept = lines.drop_common_lines(docs, report="_lines").drop("_lines")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, written in the order of the mix."""
    return mixing.interleave(docs, place="_mix").orderBy("_mix").drop("_mix")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit) and their number.

    ``docs`` is read from stored files; sorting by ``position`` gives the order in which they were written.
    """
    ids = chunked_bpe.encoded(F.col("text"), queries.tokenizer_file("byte_bpe_50k.json"))
    return (docs.select("doc_id", "lang", "source", stored_position().alias("position"), ids.alias("token_ids"))
            .withColumn("n_tokens", chunked_bpe.token_count(F.col("token_ids"))))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_common_lines),
    ("near-copy dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
