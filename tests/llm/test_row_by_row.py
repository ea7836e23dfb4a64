"""Operators that judge each row alone: empty tables, repeated rows and extra columns."""

from __future__ import annotations

import os

from shoplens.llm import bpe, token_counts, url_rules

SCHEMA = "ids string, doc_id bigint, text string, n_tokens string"


def operators():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return [lambda docs: bpe.encode(docs, vocabulary, decoded=True),
            lambda docs: token_counts.section_tokens(docs, vocabulary),
            lambda docs: url_rules.judge_urls(docs.withColumnsRenamed({"doc_id": "page_id", "text": "url", "ids": "host"}),
                                              url_rules.UNWANTED)]


def test_empty_tables_give_empty_results(spark):
    for operator in operators():
        assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_stay_repeated(spark):
    rows = [("x", 1, "a\nb", None), ("x", 1, "a\nb", None), (None, None, None, None), ("y", 1, "", None)]
    for operator in operators():
        got = operator(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(r[0] or 0 for r in got) == [0, 1, 1, 1]
