"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the ``documents`` schema. See the operators in :mod:`edgeframe.llm` for how
each handles nulls, duplicates and empty input; extra columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.llm import queries
from edgeframe.llm.packing import pack
from edgeframe.llm.quality import drop_low_quality
from edgeframe.llm.secrets import redact_secrets
from edgeframe.llm.simhash import drop_near_duplicates
from edgeframe.plans.checkpoints import checkpoint
from edgeframe.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, load_table(spark, sf_dir, "labels"), *queries.document_site()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix."""
    return queries.build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Every document copy is packed."""
    return pack(queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing to Parquet between stages."""
    docs = load_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES[:-1]:
        stage_checkpoint = checkpoint(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.drop()
        docs = stage_checkpoint.frame
        previous_checkpoint = stage_checkpoint
    return STAGES[-1][1](spark, docs, sf_dir)
