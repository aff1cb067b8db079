"""Finding and redacting personal data and secrets in texts, with Spark expressions only.

Exact patterns find e-mail and IP addresses, payment cards and phone numbers.
Further spans come from generators that propose far too much, overlaps included:
words with digits, assignments and groups of digits.  Boosted trees score each by its
format and by the text around it, and those above a calibrated limit are kept.  The
trees learn from spans whose nature is known: what the exact patterns cover or what
has the form of a credential, against everything else that was proposed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.boosting import Trees, fit_trees
from citystream.llm.common import corpus_table
from citystream.llm.rules import threshold

_LOCAL, _PART = "[A-Za-z0-9._%+-]", r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Exact kinds in their order of output.  A match may only begin where a run of its
#: characters does or where the last match ended, and repetitions keep what they took:
#: that changes no match, but keeps long runs from being searched again and again.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "word": r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",
    "assignment": r"(?<![A-Za-z0-9_])[A-Za-z_]{3,16}\s?[=:]\s?[\"']?[A-Za-z0-9+/_-]{12,}+[\"']?",
    "digits": r"(?<![0-9])[0-9]++(?:[ ().-]{1,2}[0-9]++)++",
}
#: Characters of which a match has at least one; a text without them isn't searched.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]", "word": "[0-9@]", "assignment": "[=:]", "digits": "[0-9]"}
CREDENTIAL = r"AKIA[0-9A-Z]{16}|(?i)(?:password|passwd|token|secret)\s?[=:]"
CUE = r"(?i)password|passwd|token|secret|key|phone|tel|mail|card|iban"
#: Characters in a piece of a text, and steps of a walk in a block; both keep the work in proportion to a text's length.
PIECE, PART = 1024, 32
#: What a span found by the trees is called.
OTHER = "private"
#: Numbers in a candidate's format: its generator and those of :func:`_format`.
FORMAT_SIZE = 11
#: Share of other candidates that may be taken for private ones when the limit is set.
FALSE_SHARE = 0.01


def _with(function: Callable, value) -> Callable[[Column], Column]:
    """``function`` of an array's item alone, with its second argument set."""
    return lambda item: function(item, value)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


CHECKS = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": lambda found: F.length(digits(found)).between(13, 19) & F.call_function("luhn_check", digits(found)),
    "phone": lambda found: F.length(digits(found)).between(9, 15),
}


def _walk(n: Column, at: Callable[[Column, Column], Column], out: Callable[[Column, Column], Column], join: Callable[[Column, Column], Column], kind: str) -> Column:
    """``out(position, i)`` for each i below ``n``, where the position starts from 0 and ``at(position, i)`` is the next.

    An aggregate copies its state at every step, so it runs over short blocks.  The
    position at a block's start is that of the blocks before, put together by ``join``.
    """
    none = F.expr(f"CAST(array() AS array<{kind}>)")

    def own(block: Column) -> Column:
        return F.sequence(block * PART, F.least(n, block * PART + PART) - 1)

    def results(block: Column, start: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            return F.struct(at(state["at"], i).alias("at"), F.concat(state["out"], F.array(out(state["at"], i))).alias("out"))

        return F.coalesce(F.aggregate(own(block), F.struct(start.alias("at"), none.alias("out")), step, lambda s: s["out"]), none)

    blocks = F.sequence(F.lit(0), F.floor((n - 1) / PART).cast("int"))
    moved = F.transform(blocks, lambda block: F.aggregate(own(block), F.lit(0), at))
    starts = F.aggregate(moved, F.array(F.lit(0)), lambda known, m: F.concat(known, F.array(join(F.element_at(known, F.lit(-1)), m))))
    return F.when(n > 0, F.flatten(F.zip_with(blocks, starts, results))).otherwise(none)


def _located(found: Column, between: Column) -> Column:
    """Matches as (start, end, found, before, after) in code points, from the matches and the texts between them."""

    def end(at: Column, i: Column) -> Column:
        return at + F.length(F.get(between, i)) + F.length(F.get(found, i))

    def span(at: Column, i: Column) -> Column:
        return F.struct(
            (at + F.length(F.get(between, i))).alias("start"), end(at, i).alias("end"), F.get(found, i).alias("found"),
            F.right(F.get(between, i), F.lit(16)).alias("before"), F.left(F.get(between, i + 1), F.lit(2)).alias("after"),
        )

    return _walk(F.size(found), end, span, lambda a, b: a + b, "struct<start:int,end:int,found:string,before:string,after:string>")


def _first_beyond(spans: str, at: Column) -> Column:
    """The first of ``spans``, which are in order and don't overlap, that ends after ``at``; null if none does.

    A binary search: the sum of the powers of two that lead past spans ending by then.
    """

    def step(n: Column, bit: Column) -> Column:
        jump = F.call_function("shiftleft", F.lit(1), bit)
        return n + F.when(F.get(spans, n + jump - 1)["end"] <= at, jump).otherwise(0)

    bits = F.sequence(F.length(F.bin(F.size(spans))) - 1, F.lit(0), F.lit(-1))
    return F.get(spans, F.aggregate(bits, F.lit(0), step))


def _replaced(spans: str, pieces: str) -> Column:
    """The text, given in ``pieces`` of :data:`PIECE` characters, with ``name`` in place of each of ``spans``.

    The spans are in order.  What one has beyond an earlier one that it overlaps is
    filled with ``more``.
    """
    size = (F.size(pieces) - 1) * PIECE + F.length(F.get(pieces, F.size(pieces) - 1))

    def part(start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, without a walk from its beginning."""
        own = F.sequence(F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int"))
        cut = F.transform(own, lambda i: F.substring(F.get(pieces, i), F.greatest(start - i * PIECE, F.lit(0)) + 1, end - F.greatest(start, i * PIECE)))
        return F.when(end > start, F.array_join(cut, "")).otherwise("")

    def at(now: Column, i: Column) -> Column:
        return F.greatest(now, F.get(spans, i)["end"])

    def out(now: Column, i: Column) -> Column:
        s = F.get(spans, i)
        over = F.when(s["start"] >= now, F.concat(part(now, s["start"]), s["name"])).otherwise(F.repeat(s["more"], s["end"] - now))
        return F.when(i < F.size(spans), over).otherwise(part(now, size))  # the last place is the text's end

    return F.array_join(_walk(F.size(spans) + 1, at, out, F.greatest, "string"), "")


def _find(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``rows`` (with ``text``) plus a column of located matches per pattern, leftmost first, never overlapping."""
    kept = rows.columns
    needs = {NEEDS[k]: f"has_{k}" for k in patterns}
    rows = rows.select("*", *[F.col("text").rlike(some).alias(name) for some, name in needs.items()])
    none = F.expr("CAST(array() AS array<string>)")
    found = [F.when(F.col(needs[NEEDS[k]]), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none).alias(f"{k}_found") for k, p in patterns.items()]
    rows = rows.select("*", *found)
    cut = [F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)).alias(f"{k}_between") for k, p in patterns.items()]
    rows = rows.select("*", *cut)
    return rows.select(*kept, *[_located(F.col(f"{k}_found"), F.col(f"{k}_between")).alias(k) for k in patterns])


def with_exact_spans(rows: DataFrame) -> DataFrame:
    """``rows`` plus a column per exact kind, without the matches that fail its check."""
    checked = {k: F.filter(k, _with(lambda s, check: check(s["found"]), CHECKS[k])) for k in PATTERNS}
    return _find(rows, PATTERNS).withColumns(checked)


def _format(c: Column) -> list[Column]:
    """Small whole numbers that describe a candidate and its surroundings."""
    size = F.length(c["found"])
    n_digits, n_letters, n_upper = (F.length(F.regexp_replace(c["found"], f"[^{p}]", "")) for p in ("0-9", r"\p{L}", "A-Z"))
    dots = size - F.length(F.replace(c["found"], F.lit("."), F.lit("")))
    return [
        F.least(F.floor(size / 8), F.lit(5)), F.floor(4 * n_digits / size), F.floor(4 * n_letters / size), F.floor(2 * n_upper / size),
        F.least(F.floor(n_digits / 4), F.lit(5)), F.least(dots, F.lit(3)), F.contains(c["found"], F.lit("@")).cast("int"),
        F.concat(c["before"], c["found"]).rlike(CUE).cast("int"), c["before"].rlike(r"[=:(]\s?$").cast("int"), F.startswith(c["after"], F.lit("\n")).cast("int"),
    ]


def _pieces() -> Column:
    return F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))


def _blanks() -> Column:
    """Spaces in place of the exact spans, for :func:`_replaced`."""

    def blank(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.repeat(F.lit(" "), s["end"] - s["start"]).alias("name"), F.lit(" ").alias("more"))

    return F.array_sort(F.concat(*[F.transform(k, blank) for k in PATTERNS]))


def with_candidates(rows: DataFrame) -> DataFrame:
    """``rows`` with exact spans plus ``candidates``: (start, end, exact, credential, format).

    Where a candidate reaches beyond an exact span, the text is searched again without
    its exact spans, so that what remains of the candidate is one of its own.
    """
    whole = {k: f"{k}_whole" for k in GENERATORS}
    found = _find(rows, GENERATORS).withColumnsRenamed(whole)

    def touches(c: Column, further: Callable[[Column], Column]) -> Column:
        """Whether an exact span that overlaps ``c`` meets a condition; of several, the first is enough."""

        def one(kind: str) -> Column:
            first = F.array(_first_beyond(kind, c["start"]))
            return F.exists(first, lambda s: F.coalesce((s["start"] < c["end"]) & further(s), F.lit(False)))

        return reduce(lambda a, b: a | b, [one(k) for k in PATTERNS])

    def beyond(c: Column) -> Column:
        return touches(c, lambda s: (c["start"] < s["start"]) | (s["end"] < c["end"]))

    cut = reduce(lambda a, b: a | b, [F.exists(k, beyond) for k in whole.values()])
    found = found.select("*", F.col("text").alias("text_whole"), cut.alias("cut"))
    found = found.select("*", F.when(F.col("cut"), _pieces()).alias("pieces"), F.when(F.col("cut"), _blanks()).alias("blanks"))
    found = found.withColumn("text", F.when(F.col("cut"), _replaced("blanks", "pieces")).otherwise("")).drop("cut", "pieces", "blanks")
    found = _find(found, GENERATORS).withColumn("text", F.col("text_whole"))

    def describe(c: Column, generator: int) -> Column:
        covered = touches(c, lambda s: F.lit(True))
        numbers = F.array(F.lit(generator), *[F.coalesce(x.cast("int"), F.lit(0)) for x in _format(c)])
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), covered.alias("exact"), c["found"].rlike(CREDENTIAL).alias("credential"), numbers.alias("format"))

    def is_new(c: Column, known: str) -> Column:
        first = F.array(_first_beyond(known, c["start"]))
        return ~F.exists(first, lambda s: F.coalesce((s["start"] == c["start"]) & (s["end"] == c["end"]), F.lit(False)))

    every = [F.transform(F.concat(whole[k], F.filter(k, _with(is_new, whole[k]))), _with(describe, i)) for i, k in enumerate(GENERATORS)]
    return found.withColumn("candidates", F.concat(*every)).drop(*GENERATORS, *whole.values(), "text_whole")


@dataclass
class Selector:
    """Trees over a candidate's format and the log-odds above which it is private."""

    trees: Trees
    limit: float


def fit_selector(rows: DataFrame) -> Selector:
    """Learn from the candidates of all ``rows``.

    They are counted by format first; the formats are a fixed set of small numbers,
    so what is collected doesn't grow with the corpus.  A fifth of the texts sets the
    limit and isn't learnt from.
    """
    each = with_candidates(with_exact_spans(rows)).select((F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held"), "candidates")
    # explode() would have Spark filter empty arrays first, and search every text again for that
    each = each.select("held", F.explode_outer("candidates").alias("c"))  # apart from the text, which each row would carry
    each = each.filter("c IS NOT NULL")
    counts = each.groupBy("held", "c.format", (F.col("c.exact") | F.col("c.credential")).alias("private")).count().collect()
    counts.sort()
    learnt = [r for r in counts if not r["held"]]
    table = np.array([r["format"] for r in learnt], float).reshape(-1, FORMAT_SIZE)
    trees = fit_trees(table, np.array([float(r["private"]) for r in learnt]), np.array([r["count"] for r in learnt], float), trees=12, depth=3, rate=0.5)
    held = [r for r in counts if r["held"]]
    odds = trees.log_odds(np.array([r["format"] for r in held], float).reshape(-1, FORMAT_SIZE)) if held else []
    scores = [(float(o), 0 if r["private"] else r["count"], r["count"] if r["private"] else 0) for o, r in zip(odds, held, strict=True)]
    return Selector(trees, threshold(scores, FALSE_SHARE))


def with_private_spans(rows: DataFrame, selector: Selector) -> DataFrame:
    """``rows`` plus a column per exact kind and the further spans in ``private``, by start."""

    def chosen(c: Column) -> Column:
        score = selector.trees.column([F.get(c["format"], F.lit(i)) for i in range(FORMAT_SIZE)])
        return ~c["exact"] & (score >= selector.limit)

    # as single numbers, equal spans are found by hashing
    spans = F.transform(F.filter("candidates", chosen), lambda c: c["start"].cast("long") * 2**32 + c["end"])
    bounds = F.transform(F.array_sort(F.array_distinct(spans)), lambda n: F.struct(F.floor(n / 2**32).cast("int").alias("start"), (n % 2**32).cast("int").alias("end")))
    return with_candidates(with_exact_spans(rows)).withColumn(OTHER, bounds).drop("candidates")


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of all spans, comma-joined."""
    return F.array_join(F.concat(*[F.transform(k, _with(lambda s, k: F.concat_ws(":", F.lit(k), s["start"], s["end"]), k)) for k in kinds]), ",")


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, the number of spans of each exact kind, their digest, and all spans.

    ``spans`` lists kind:start:end by kind, then start, in code points with the end
    exclusive; spans of different kinds may overlap.  Null texts count as empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = with_private_spans(rows, fit_selector(rows))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed([*PATTERNS]), 256).alias("base_sha256"), _listed([*PATTERNS, OTHER]).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, overlapping ones by that of the first.

    Other columns, whatever their names, and null texts stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = with_private_spans(rows, fit_selector(rows.select("text")))
    kinds = [*PATTERNS, OTHER]

    def named(s: Column, kind: str) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("name"), F.lit("").alias("more"))

    spans = F.array_sort(F.concat(*[F.transform(k, _with(named, k)) for k in kinds]))
    found = found.select("row", spans.alias("spans"), F.when(F.size(spans) > 0, _pieces()).alias("pieces"))
    text = F.when(F.size("spans") > 0, _replaced("spans", "pieces")).otherwise(F.col("row")[text_col])
    return found.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_private(corpus_table(spark, data_dir, "documents"))
