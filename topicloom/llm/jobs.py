"""The operators over a folder of tables, one function per job."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import exact_search, line_dedup, mixing, neighbours, packing, passages, simhash, token_files, toxicity
from topicloom.llm.storage import new_folder
from topicloom.llm.tokens import tokenizer_json


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return line_dedup.remove_boilerplate(table(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with their token ids, placed in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_json())


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    return packed(table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """The toxicity model fitted on labelled documents that aren't held out."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    marks = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").alias("label"))
    return toxicity.train(texts, marks.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and whether it counts as toxic."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity_model(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.add_score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list what each document holds."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_json())
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


#: Parts of the tokens that texts of low (0) and high (1) quality shall have.
QUALITY_MIX = {"0": 0.15, "1": 0.85}


def mix_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that keep every document and repeat others until the quality classes have their parts."""
    marks = labels.select("doc_id", F.col("quality").cast("string").alias("domain"))
    return mixing.mix(docs, marks, QUALITY_MIX, min_rate=1.0)


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is read per pass for the wanted mix of quality classes."""
    mixed = mix_by_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return mixed.select("doc_id", "source", "tokens", "shares", "rate", "copies")


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that score below the toxicity threshold, unchanged."""
    row = docs.select(F.struct(*_columns(docs)).alias("row"), F.col("text"))
    scored = toxicity.add_score(row, toxicity_model(docs, labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines, in the same columns."""
    cleaned = line_dedup.remove_boilerplate(docs)
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars).select(*_columns(docs))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Of rows that repeat the id, one stays. Rows without an id can't be told apart by
    it and all stay.
    """
    found = simhash.near_duplicates(docs.select("doc_id", "text"))
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*_columns(docs)).dropDuplicates(["doc_id"]).unionByName(
        docs.where(F.col("doc_id").isNull())
    )


def repeated_for_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``docs`` as often as the wanted mix of quality classes asks for."""
    row = docs.select(F.struct(*_columns(docs)).alias("row"), "doc_id", "text")
    mixed = mix_by_quality(row, labels)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all vectors for every vector whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest whole-number inner product for every vector whose id is divisible by 100."""
    vectors = table(spark, tables_dir, "embeddings")
    return exact_search.exact_top(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    cut = passages.remove_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["begin"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
