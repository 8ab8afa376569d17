"""Tests for physical query plans and handling of malformed input."""

import re

import pytest
from pyspark.sql.functions import expr

from hireledger.llm import language, pii, queries
from hireledger.llm.pieces import encode_documents
from tests.llm.corpus import documents


@pytest.mark.parametrize(
    "query",
    [queries.personal_data, queries.document_tokens, queries.document_languages],
)
def test_plan_has_single_python_udf_and_no_shuffle(spark, sample, capsys, query):
    query(spark, sample).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("over_slices") == 1
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


@pytest.mark.usefixtures("nothing_is_small")
def test_passage_removal_shuffles_text_once(spark, sample, capsys):
    result_df = queries.repeated_passages(spark, sample)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # Synthetic email address, deliberately corrupted by prepending an invalid UTF-8 byte.
    docs_df = documents(spark, [(1, " ann@mail.example", "aa")], "lang")
    docs_df = docs_df.withColumn("text", expr("concat(CAST(X'FF' AS STRING), text)"))
    assert pii.redact_pii(docs_df).first().text == "� <EMAIL>"
    assert (
        encode_documents(docs_df, queries.load_piece_model(spark))
        .select("lossless")
        .first()
        .lossless
    )
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert predictions_df.select("lang_pred").first().lang_pred == "aa"
