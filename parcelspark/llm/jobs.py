"""Jobs over the stored tables: each applies an operator to the whole of its table and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.bpe import decode_texts, encode_texts, read_vocabulary
from parcelspark.llm.chats import format_chats
from parcelspark.llm.credentials import find_secrets
from parcelspark.llm.decontaminate import find_contamination, is_contaminated, words_hit
from parcelspark.llm.personal import BASE_KINDS, KINDS, classify_spans, fit_model, propose_spans
from parcelspark.llm.quality import assess_quality
from parcelspark.llm.repeats import remove_repeats
from parcelspark.llm.shards import write_shards
from parcelspark.llm.similar import similar_documents
from parcelspark.llm.texts import find_matches, span_report
from parcelspark.llm.token_counts import count_tokens
from parcelspark.llm.warc import read_archives, write_archives
from parcelspark.session import materialize, new_run_dir


#: Texts that a Python worker holds at once; Spark's default is meant for short rows.
TEXTS_A_BATCH = 1_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table of texts, with the session set to pass them to Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_A_BATCH)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold credentials?"""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return span_report(find_secrets(docs), "doc_id", "secrets", ["assign", "access", "hex"])


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, proven to decode to the same bytes: their number and digests."""
    vocabulary = read_vocabulary()
    docs = encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode_texts(docs, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each?"""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, data_dir, "benchmark")).select("doc_id", "contamination.*")
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s.item_id)))
    found = found.select("doc_id", "n_words", words_hit(F.col("spans")).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the measures behind each verdict."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return assess_quality(docs).select("doc_id", "quality.*")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same?  Links at 85 % of shared four-word shingles, as components."""
    return similar_documents(read(spark, data_dir, "documents"), words=4, percent=85)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and where those stood."""
    cut = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    lengths = F.transform("removed", lambda s: s.end - s.start)
    n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return cut.select("doc_id", n_removed.alias("n_removed_chars"), "removed", "text")


def count_tokens_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens does each document have before and after its e-mail addresses are masked?

    ``segments`` keeps the counts by segment, so that later edits of the masked texts need not encode them again.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    emails = F.when(F.contains("text", F.lit("@")), find_matches(F.col("text"), KINDS[0].pattern))
    masks = F.transform(emails, lambda s: F.struct(s.start, s.end, F.lit("<email>").alias("replacement")))
    counted = count_tokens(docs.withColumn("edits", masks), read_vocabulary())
    n_edits = F.size(F.coalesce("edits", F.array())).cast("long")
    return counted.select("doc_id", "n_tokens", "n_tokens_edited", n_edits.alias("n_edits"), "n_chars_encoded", "segments")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations as training texts, without those that a longer one begins with."""
    return format_chats(read(spark, data_dir, "conversations"))


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold personal data?"""
    proposed = materialize(propose_spans(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text"))
    return span_report(classify_spans(proposed, fit_model(proposed)), "doc_id", "personal", BASE_KINDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives, read these back, and list each page's record."""
    folder = new_run_dir(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write all documents, with their texts, into equally many rows a shard, and list the place of each."""
    written = write_shards(read(spark, data_dir, "documents"), new_run_dir(spark, "shards"), shards)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return written.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
