"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the `documents` schema, including extra
columns of any name. Texts are never truncated. Null, empty and blank texts are treated as clean and as duplicates of
each other; repeated rows are also duplicates. An empty table passes through every stage and produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from inkmill.llm import mixing, near_duplicates, pii, queries, toxicity
from inkmill.llm.frames import read_table, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group and all documents with a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped, and documents without PII are unchanged."""
    return pii.mask_personal_data(docs, pii.fit_span_model(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears up to three times and keeps its id."""
    return mixing.mix_documents(docs, queries.CORPUS_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into chunks of token ids with their positions in training sequences."""
    return queries.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
