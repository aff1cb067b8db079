"""Common lines against a plain version and against SQL over the document table."""

from __future__ import annotations

import duckdb
import pytest

from citystream.llm import lines
from tests.llm.test_corpus import ODD, corpus, prose

SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(texts, min_chars: int, min_documents: int) -> dict:
    held: dict = {}
    own = [(t or "").split("\n") for t in texts]
    for i, doc in enumerate(own):
        for line in doc:
            held.setdefault(lower(line.strip(SPACE)), set()).add(i)
    out = {}
    for i, doc in enumerate(own):
        gone = [len(k) >= min_chars and len(held[k]) >= min_documents and max(held[k]) != i for k in (lower(line.strip(SPACE)) for line in doc)]
        out[i] = (len(doc), sum(gone), "\n".join(line for line, g in zip(doc, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("frequent", [50_000, 2])  # with 2, most common lines take the shuffled join
def test_common_lines_equal_a_plain_version(spark, frequent):
    shared = [prose(i, 12)[:30] + "É" * (i % 3) for i in range(9)]
    texts = [*ODD, *("\n".join(f" {s.upper() if (i + j) % 2 else s}\t" for j, s in enumerate(shared) if (i * 7 + j) % (j + 2) == 0) for i in range(60))]
    texts += ["\n".join([shared[0]] * 3), "\n", "\n\n" + shared[0], "\n".join(f"{shared[1]}\n{k}" for k in range(30_000)), shared[2] + "\r"]
    got = lines.drop_common_lines(corpus(spark, texts), 20, 4, frequent_lines=frequent).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in got} == plain(texts, 20, 4)
    assert sum(r["n_dropped"] for r in got) > 50


def test_repeated_rows_and_missing_ids(spark):
    line = "a line that everybody has, long enough to count"
    rows = [(1, line), (1, line), (1, f"{line}\nnew"), (2, line), (None, line), (None, None), (3, line)]
    got = lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=4).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 1, 1, ""), (1, 1, 1, ""), (1, 2, 1, "new"), (2, 1, 1, ""), (None, 1, 1, ""), (None, 1, 0, ""), (3, 1, 0, line)], key=repr
    )
    assert lines.drop_common_lines(corpus(spark, [])).count() == 0


def test_document_job_equals_its_statement(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/sf0.01/documents.parquet')")
    expected = sorted(con.execute(lines.COMMON_LINES_SQL).fetchall())
    got = sorted(map(tuple, lines.document_lines(spark, f"{data_root}/sf0.01").collect()))
    assert got == expected and sum(r[2] for r in got) > 0
