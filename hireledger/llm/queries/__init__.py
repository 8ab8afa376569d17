"""Corpus operators exposed as `(spark, data_dir)` queries, each run over a full table.

`data_dir` contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `labels.parquet`
(`doc_id`, `quality`) and `embeddings.parquet` (`vec_id`, `embedding`, `label`). Queries expressible
in plain SQL have a DuckDB file of the same name in this package, which tests use as the reference.
"""

import hashlib
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from hireledger.functions.joins import join_null_safe
from hireledger.llm import language, mixing, neighbours, pii, quality, whitening
from hireledger.llm.compression import compress_vectors
from hireledger.llm.exact_duplicates import find_exact_duplicates
from hireledger.llm.grid import Grid
from hireledger.llm.near_duplicates import Resemblance, near_duplicates
from hireledger.llm.pieces import PieceModel, encode_documents, read_model
from hireledger.llm.simhash import simhash_duplicates
from hireledger.llm.substrings import remove_repeated_passages
from hireledger.sources.scratch import materialize

SOURCE_WEIGHTS = mixing.cyclic_weights([5, 2, 1])
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at `path`, or the default model in `TOKENIZER_DIR`."""
    return read_model(
        spark, path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )


def read_query_sql(query_name: str) -> str:
    return resources.files(__name__).joinpath(f"{query_name}.sql").read_text("utf-8")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, of=5)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scores = quality.score_quality(read_corpus(spark, data_dir), labels)
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking texts with at least 80% word-bigram similarity."""
    similarity = Resemblance(shingle_words=2, percent=80)
    return near_duplicates(read_corpus(spark, data_dir), similarity).drop("text_key")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir), window=35)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1."""
    plan = mixing.plan_mix(
        read_corpus(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 cosine neighbours, excluding self-matches, of each id divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and flag the rows to keep."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("text_key")


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    encoded = encode_documents(
        read_corpus(spark, data_dir), load_piece_model(spark, model_path)
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) n_tokens", "token_ids", "lossless"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and group, linking within Hamming distance 3."""
    groups = simhash_duplicates(read_corpus(spark, data_dir), shingle_words=3, radius=3)
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_expr, "component_id", "kept")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each vector in 4 bytes, with its error, per-label error and a codebook digest."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    codebooks, encoded = compress_vectors(
        vectors, parts=4, entries=256, rounds=4, carry=["label"]
    )
    encoded = materialize(encoded)
    label_errors = materialize(
        encoded.groupBy("label").agg(expr("sum(error) AS label_error"))
    )
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return join_null_safe(encoded, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{hashlib.sha256(codebooks_csv.encode()).hexdigest()}' AS codebooks_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten vectors along the top 8 principal components, with one row per vector and component.

    `deviation` grows quadratically with `n` and is null when it overflows 64 bits, starting at
    about three million unit vectors. `exact_deviation` always has the full value.
    """
    vectors = read_corpus(spark, data_dir, "embeddings")
    whitener = whitening.fit_whitener(
        vectors, components=8, grid=Grid(1024, offset=100_000)
    )
    whitened = materialize(whitener.whiten(vectors))
    variance_ratios = lit(whitener.explained.tolist()).cast("array<double>")
    exploded = whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (axis, whitened)"
    )
    return exploded.select(
        "vec_id",
        expr("axis + 1 AS component"),
        lit(whitener.rows).cast("long").alias("n"),
        expr("try_cast(deviation AS BIGINT) AS deviation"),
        "whitened",
        variance_ratios[col("axis")].alias("explained"),
        lit(whitening.identity_error(whitened, len(whitener.variances))).alias(
            "identity_error"
        ),
        col("deviation").alias("exact_deviation"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `of` is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
