"""Removal of lines that many documents share.

Lines are exploded, normalised and hashed; the documents holding each hash are
counted; lines over the threshold go, except in the last document holding them;
what is left is reassembled by position. Only DataFrame functions are used.

Only hashes and positions are shuffled by line. The texts move once, when the
positions to drop are joined back to them. A line found in a large part of the
corpus is counted with partial aggregates and spread over ``salts`` keys when
its verdict is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.llm.storage import keeps_names

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a missing document id, below every real one.
NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


@keeps_names
def drop_common_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20,
                      min_docs: int = 3, report: str = "line_report", salts: int = 32) -> DataFrame:
    """``docs`` with its common lines removed, and a struct column ``report``
    (``n_lines`` before dropping, ``n_dropped``).

    A line goes when its key has ``min_chars`` characters or more and occurs in
    ``min_docs`` or more distinct documents, unless its document has the
    largest id among them. Null and empty texts count as one empty line and
    come back as an empty text. Rows without an id count as one document with
    an id below all others. Repeated rows get equal results. All other columns
    are kept as they are.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    row = [F.coalesce(F.col(doc_id), F.lit(NO_ID)).alias("_line_doc"), F.xxhash64(F.col(text)).alias("_line_text")]
    key = line_key(F.col("_line"))
    keyed = (docs.select(*row, F.posexplode(lines).alias("_line_pos", "_line"))
             .select("_line_doc", "_line_text", "_line_pos", key.alias("_line_key"))
             .where(F.char_length("_line_key") >= min_chars)
             .select("_line_doc", "_line_text", "_line_pos", F.xxhash64("_line_key").alias("_h1"),
                     F.xxhash64(F.lit(min_chars), "_line_key").alias("_h2")))
    common = (keyed.select("_h1", "_h2", "_line_doc").distinct()
              .groupBy("_h1", "_h2").agg(F.count("*").alias("_n"), F.max("_line_doc").alias("_last"))
              .where(F.col("_n") >= min_docs)
              .select("_h1", "_h2", "_last", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")))
    dropped = (keyed.withColumn("_salt", F.pmod(F.xxhash64("_line_doc", "_line_pos"), F.lit(salts)).cast("int"))
               .join(common, ["_h1", "_h2", "_salt"])
               .where(F.col("_line_doc") != F.col("_last"))
               .groupBy("_line_doc", "_line_text").agg(F.collect_set("_line_pos").alias("_gone")))
    joined = docs.withColumns({"_line_doc": row[0], "_line_text": row[1]}).join(dropped, ["_line_doc", "_line_text"], "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("_all") - 1), F.col("_gone"))
    kept = F.array_join(F.transform(stay, lambda i: F.get("_all", i)), "\n")
    out = joined.withColumn("_all", F.when(F.col("_gone").isNotNull(), lines))
    counts = F.struct(F.size(lines).cast("long").alias("n_lines"),
                      F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))
    new_text = F.when(F.col("_gone").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(kept)
    columns = [new_text.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return out.select(*columns, counts.alias(report))
