"""The operators applied to whole tables of a folder, as functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import archives, bpe, decontaminate, fill_in_middle, fingerprints, html_text, lines, near_copies, nearest_neighbours, quality, sharding, token_files

END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file of the lower-casing word tokenizer, by default in the folder TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return html_text.extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight uniformly shuffled shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(rows, 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, found again through the capture index and read back."""
    pages = table(spark, folder, "pages")
    index = archives.write_index(archives.write_archives(pages))
    found = archives.look_up(index, pages.select(archives.url_key("url").alias("key")))
    return archives.read_captures(found).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of each document begin in the corpus, read back from compressed files."""
    manifest = token_files.write_token_files(table(spark, folder, "documents"), word_vocabulary(), END_OF_DOCUMENT)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read_token_files(manifest).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, and how many others are at least 0.8 similar to it."""
    return near_copies.link_documents(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited form and to its neighbour."""
    return fingerprints.fingerprint_documents(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = word_vocabulary()
    encoded = bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.coalesce("ids", F.lit(b"")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids("ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """A quarter of all documents, by their id, whose labels no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def quality_model(documents: DataFrame, spark: SparkSession, folder: str) -> quality.QualityModel:
    """A model fitted to labelled and unlabelled documents outside the held-out quarter."""
    return quality.fit_quality(documents.where(~held_out()), table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    documents = table(spark, folder, "documents")
    score = quality.quality_score("text", quality_model(documents, spark, folder))
    scored = documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each line that an earlier one repeats removed."""
    return lines.drop_repeated_lines(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-middle form and of the text rebuilt from it."""
    texts = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return texts.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest_neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
