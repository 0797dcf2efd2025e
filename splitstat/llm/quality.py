"""Quality rules whose cutoffs carry a guarantee, in built-in expressions only.

A rule rejects a document whose rate of some flaw lies above a cutoff.  The
cutoffs come from labelled documents, for each stratum (language) apart.
From the most lenient cutoff on, an exact binomial test asks whether the rule
rejects fewer good documents than allowed; testing stops at the first cutoff
that fails.  The limit is split over the rules, so that it holds for all rules
of a stratum together, and the error level over strata and rules, so that all
strata keep it with 95 % confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitstat.session import materialize

SPACE = "[\\x20\\x09-\\x0D]+"
#: Flaws as a share of a document's words.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / n_words",
    "exclamations": "n_exclamations / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
}
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05]
#: The rules together may reject at most LIMIT of a stratum's good documents, at
#: an error level of LEVEL for all strata.
LIMIT, LEVEL = 0.05, 0.05
#: With more strata than this, cutoffs are joined by a shuffle, not a broadcast.
MOST_STRATA = 10_000


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` that the rules read; a null text has none.

    A word counts as repeated when it lies in a window of eight words that the
    text holds twice or more.  Each step is a column of its own, so that an
    array is computed once however often later steps read it.
    """
    text = F.coalesce("text", F.lit(""))
    return (
        docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.expr("aggregate(_words, 0L, (n, w) -> n + length(w))"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(text, F.lit("\\p{Lu}{2,}")).cast("long"))
        .withColumn("n_exclamations", F.regexp_count(text, F.lit("!")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.expr(
            "if(size(_hashes) < 9, array(), transform(sequence(1, size(_hashes) - 7), i -> xxhash64(slice(_hashes, i, 8))))"))
        .withColumn("_sorted", F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), array(),"
            " sort_array(transform(_windows, (h, i) -> struct(h, i))))"))
        .withColumn("_again", F.expr(
            "sort_array(transform(filter(transform(_sorted, (s, k) -> struct(s.i, s.h = get(_sorted, k - 1).h"
            " or s.h = get(_sorted, k + 1).h as twice)), s -> s.twice), s -> s.i))"))
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(_again, (i, k) -> least(8, coalesce(get(_again, k + 1) - i, 8))), 0L, (n, x) -> n + x)"))
        .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
        .drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_again")
    )


def binomial_tail(k: str, n: str, rate: float) -> Column:
    """The chance of at most k hits in n trials of the given rate, for k below
    the mean; 1 otherwise.  Terms are summed downwards from the largest."""
    odds = rate / (1 - rate)
    top = f"aggregate(sequence(1, {k}), {n} * ln({1 - rate}D), (s, i) -> s + ln(({n} - i + 1) / i * {odds}D))"
    top = f"if({k} = 0, {n} * ln({1 - rate}D), {top})"
    tail = (f"aggregate(transform(sequence(0, {k}), j -> {k} - j), struct(1D as term, 0D as total),"
            f" (s, i) -> struct(s.term * i / ({n} - i + 1) / {odds}D as term, s.total + s.term as total), s -> s.total)")
    return F.expr(f"if({k} >= {n} * {rate}D, 1D, exp({top}) * {tail})")


def cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "lang",
            limit: float = LIMIT, level: float = LEVEL) -> DataFrame:
    """``(stratum, rule, cutoff)`` of the rules that pass their test.

    Labelled documents have ``quality`` 1 (good) or 0.  Each rule gets
    an equal part of ``limit``, the share of a stratum's good documents that all
    rules together may reject.  Of the cutoffs proven to keep to it, that which
    removes most bad documents beyond good ones is chosen, the more lenient
    on a tie.  A stratum with too few labels for any proof gets no cutoff.
    """
    rates = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(f"try_divide({rate.replace(' / ', ', ')})").alias("rate"))
                      for name, rate in RULES.items()])
    grid = F.array(*[F.lit(c) for c in CUTOFFS])
    marked = labels.where("quality is not null").select("doc_id", "quality").join(measures.where("not base_failed"), "doc_id")
    over = (marked.select(F.col(stratum).alias("stratum"), "quality", F.explode(rates).alias("r"))
            .select("stratum", "quality", "r.rule", F.size(F.filter(grid, lambda c: F.col("r.rate") > c)).alias("over")))
    counted = over.groupBy("stratum", "rule", "over").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    # A document over k of the rising demands is over the last k cutoffs.
    steps = counted.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("over", "good", "bad")).alias("counts")).select(
        "stratum", "rule", "n", F.posexplode(grid).alias("step", "cutoff"), "counts")
    more = "aggregate(filter(counts, c -> c.over >= size(grid) - step), 0L, (s, c) -> s + c.{0}) as {0}"
    steps = steps.withColumn("grid", grid).selectExpr("stratum", "rule", "n", "step", "cutoff", more.format("good"), more.format("bad"))
    strata = steps.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    tested = steps.crossJoin(F.broadcast(strata)).withColumn(
        "proven", binomial_tail("good", "n", limit / len(RULES)) <= level / len(RULES) / F.col("strata"))
    order = Window.partitionBy("stratum", "rule").orderBy("step")
    return (tested.withColumn("proven", F.min("proven").over(order)).where("proven and bad > good")
            .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(F.col("bad") - F.col("good"), "cutoff")).alias("cutoff")))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The measures of every document and ``kept``: false for one that fails
    the fixed floor (``base_failed``) or a rule of its stratum.

    ``docs`` has ``doc_id``, ``text`` and the stratum's column; null is a
    stratum of its own.  ``labels`` has ``doc_id`` and ``quality``.
    """
    measures = materialize(measured(docs.select("doc_id", "text", stratum)).drop("text"), "quality-measures")
    rules = materialize(cutoffs(measures, labels, stratum).groupBy("stratum").pivot("rule", list(RULES)).agg(F.min("cutoff")),
                        "quality-cutoffs")
    if rules.count() <= MOST_STRATA:
        rules = F.broadcast(rules)
    fails = " or ".join(f"coalesce(try_divide({rate.replace(' / ', ', ')}) > {name}, false)" for name, rate in RULES.items())
    return measures.join(rules, measures[stratum].eqNullSafe(rules["stratum"]), "left").withColumn(
        "kept", F.expr(f"not (base_failed or {fails})")).drop("stratum", *RULES)


def passing(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that stay.  Rows that repeat an id, or have none, are
    judged as one document, which stays if any of them does."""
    good = judged(docs, labels, stratum).where("kept").select("doc_id").distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["doc_id"]), "left_semi").select(docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: measures and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judged(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "kept", "n_capitals", "n_exclamations")
