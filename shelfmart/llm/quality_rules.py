"""Rule-based quality filter whose thresholds follow each language and source.

Fixed base rules reject texts that are too short or repeat themselves. All further limits come from
the corpus: mergeable quantile sketches of each measure per language and source, blended with those
of the whole language, which count more the fewer documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.storage import saved

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Documents of a language and source at which its own limits and its language's count the same.
GROUP_ROWS = 200
#: A limit lies so many times the middle half's spread beyond it. The least spread keeps
#: groups in which nearly all values are equal from rejecting small deviations.
REACH = 3.0
MEASURES = {"symbol_rate": 0.01, "line_rate": 0.15, "repeat_rate": 0.15, "word_length": 0.5, "shout_rate": 0.03}


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of every whole text: words, their characters, symbols, repeated lines and phrases.

    Everything is computed inside the row. For repeated phrases, each window of three words becomes
    one number, its hash above and its place below, as many bits as the text's length asks for.
    After sorting, equal windows are neighbours.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.withColumn("_words", F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_bits": F.length(F.bin(F.size("_words").cast("long"))),
        "_joined": F.array_join("_words", ""),
        "_lines": lines,
    }).withColumns({
        "word_chars": F.length("_joined").cast("long"),
        "n_symbols": F.length(F.regexp_replace("_joined", f"[^{SYMBOLS}]+", "")).cast("long"),
        "_capitals": F.length(F.regexp_replace("_joined", "[^A-Z]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""
            sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->
                shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits) + i))"""),
    }).withColumn("_repeated", F.expr("""
        sort_array(transform(filter(_windows, (w, i) ->
            shiftright(w, _bits) = shiftright(get(_windows, i + 1), _bits) or shiftright(w, _bits) = shiftright(get(_windows, i - 1), _bits)),
            w -> w & (shiftleft(1L, _bits) - 1)))"""))
    return counted.withColumn("n_repeat_words", F.expr("""
        aggregate(transform(_repeated, (p, i) -> least(coalesce(get(_repeated, i + 1) - p, 3L), 3L)), 0L, (a, b) -> a + b)"""))


def _rates() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbol_rate": per("n_symbols", "word_chars"),
        "line_rate": per("n_dup_lines", "n_lines"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
        "shout_rate": per("_capitals", "word_chars"),
    }


def _limits(sketches: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """The rows and the upper limit of every measure in each group."""
    quantile = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
    limit = lambda m, least: quantile(m, 0.75) + REACH * F.greatest(quantile(m, 0.75) - quantile(m, 0.25), F.lit(least))
    merged = sketches.groupBy(*by).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
    return merged.select(*by, F.col("n").alias(f"{prefix}n"), *(limit(m, least).alias(f"{prefix}{m}") for m, least in MEASURES.items()))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with their counts, ``base_failed`` and the rates that have adaptive limits.

    The values pass through a generator, below which the optimizer can't push filters. It would put
    the whole chain of expressions into the filter, once for every use.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = with_counts(docs).withColumn("base_failed", base_failed).withColumns(_rates())
    values = F.explode(F.array(F.struct(*COUNTS, "base_failed", *MEASURES)))
    return rows.select(*docs.columns, values.alias("_values")).select(*docs.columns, "_values.*")


def learn_limits(rows: DataFrame) -> DataFrame:
    """The limits of each language and source, learned from ``measured`` rows that pass the base rules."""
    sketches = rows.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    own, shared = _limits(sketches, ["lang", "source"], "own_"), _limits(sketches, ["lang"], "lang_")
    return own.alias("o").join(shared.alias("s"), F.col("o.lang").eqNullSafe(F.col("s.lang"))).select(
        F.col("o.lang").alias("of_lang"), F.col("o.source").alias("of_source"),
        *(((F.col("own_n") * F.col(f"own_{m}") + GROUP_ROWS * F.col(f"lang_{m}")) / (F.col("own_n") + GROUP_ROWS)).alias(f"most_{m}") for m in MEASURES))


def with_verdict(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` rows with ``kept``: they pass the base rules, and no rate lies above its limit."""
    within = ~F.col("base_failed")
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"most_{m}"))
    group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rows.join(limits, group, "left").withColumn("kept", F.coalesce(within, F.lit(False)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """The verdict on every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and
    kept. A null text counts as empty, which fails the base rules. Null languages or sources form
    groups of their own.
    """
    rows = saved(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"), "measures")
    return with_verdict(rows, learn_limits(rows)).select("doc_id", *COUNTS, "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Rows are stored with their measures, so every text is measured once.
    """
    rows = saved(measured(docs.select("text", "lang", "source", F.struct("*").alias("document"))).drop("text"), "measures")
    # Stored, the few limits have a known size, so Spark moves them to the documents.
    return with_verdict(rows, saved(learn_limits(rows), "limits")).where("kept").select("document.*")
