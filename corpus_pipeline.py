"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps.  ``run`` writes every stage's
result as Parquet and goes on from there, so a lost executor never repeats a former stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.bpe import encode_texts, read_vocabulary
from parcelspark.llm.credentials import redact_secrets
from parcelspark.llm.decontaminate import remove_contaminated
from parcelspark.llm.jobs import read
from parcelspark.llm.quality import keep_good
from parcelspark.llm.similar import keep_one_of_similar
from parcelspark.session import materialize


def _measured(docs: DataFrame) -> DataFrame:
    """The number of characters follows the text that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject poor documents, and cut the boilerplate lines of their host from the others."""
    return _measured(keep_good(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_similar(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that would leak the benchmark."""
    return remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by their kind."""
    return _measured(redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_texts(docs, read_vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("byte-level encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
