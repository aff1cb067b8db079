"""Each stage of the corpus pipeline on small tables, and all of them in a row."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from citystream.llm import tokens
from tests.llm.test_corpus import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(900, 40)


def documents(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "xx", "made up", None if t is None else len(t)) for i, t in rows], DOCS)


def good(i: int) -> str:
    return ". ".join(prose(100 * i + k, 12).capitalize() for k in range(8)) + "."


def junk(i: int) -> str:
    return " ".join(f"$$ {i * k} ##|" for k in range(60))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Good documents with an even id, junk with an odd one; then a near copy, a leaked item, an address and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: junk(i) if i % 2 else good(i) for i in range(120)}
    texts |= {200: good(2), 202: f"{good(202)} {ITEM} {good(203)}", 204: f"{good(204)} Write to someone@example.com today. {good(205)}"}
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1 - i % 2, 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_junk_goes_and_good_documents_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(0, 120, 2), 200, 202, 204}


def test_one_document_of_each_group_stays(spark, data_dir):
    docs = documents(spark, [(5, good(1)), (3, good(1)), (8, good(2)), (8, "another text under the same id"), (9, None), (10, ""), (None, good(4)), (None, good(4))])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, data_dir)
    rows = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert rows == {(3, good(1)), (8, min(good(2), "another text under the same id")), (9, None), (None, good(4))}


def test_documents_with_benchmark_items_go(spark, data_dir):
    docs = documents(spark, [(1, good(1)), (2, f"{good(2)} {ITEM}"), (None, ITEM), (None, good(3)), (4, None)])
    kept = corpus_pipeline.drop_leaks(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, good(1)), (None, good(3)), (4, None)}


def test_redaction_brings_lengths_up_to_date(spark, data_dir):
    docs = documents(spark, {1: "to someone@example.com now", 2: None, 3: good(3)})  # a made-up address
    rows = corpus_pipeline.redact_private(spark, docs, data_dir).orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("to [EMAIL] now", 14), (None, None), (good(3), len(good(3)))]


def test_all_stages_in_a_row(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    expected = {i: good(i) for i in range(0, 120, 2)} | {204: f"{good(204)} Write to [EMAIL] today. {good(205)}"}
    assert {r["doc_id"] for r in rows} == {*expected}  # 200 is a copy of 2, and 202 holds the item
    library = Tokenizer.from_str(tokens.tokenizer_file("word_bpe_49k.json"))
    for r in rows:
        ids = [*library.encode(expected[r["doc_id"]], add_special_tokens=False).ids, 0]
        assert (r["piece"], r["length"], r["ids_crc32"]) == (0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
