"""Filter, deduplicate, reweight and tokenize a corpus of raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`labels.parquet`. Its output is materialized as Parquet in the shared directory for the next stage.

All stages handle nulls in any column, empty or very long text and empty input, and pass other
columns through unchanged. Null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hireledger.llm.exact_duplicates import drop_exact_duplicates
from hireledger.llm.mixing import mix_sources
from hireledger.llm.near_duplicates import Resemblance, drop_near_duplicates
from hireledger.llm.pieces import encode_documents
from hireledger.llm.quality import drop_low_quality
from hireledger.llm.queries import SOURCE_WEIGHTS, load_piece_model, read_corpus
from hireledger.session import build_session
from hireledger.sources.scratch import materialize_alone


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels. No-op without labels."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the highest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster at 80% five-word shingle similarity and keep each cluster's lowest-ID rows."""
    return drop_near_duplicates(docs, Resemblance(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights 5, 2 and 1, dropping rows or repeating them up to three times."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `lossless` in every row, including duplicates."""
    return encode_documents(docs, load_piece_model(spark)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_alone(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)
