"""Quality rules whose cutoffs follow from each language and source.

Per language and source a mergeable quantile sketch of every measure is kept.  A
measure's cutoff lies some way beyond a high quantile of its group, in proportion to
the group's spread, so it moves with the material and a clean group loses nothing.  Groups that
are too small to tell take the sketches of their language, merged; languages that
are too small take those of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.staging import stage
from roadpulse.llm.text import WHITE_SPACE, visible_length

SYMBOLS = "#*$%&|<>"

# Measure: the two quantiles that tell its spread, how many such spreads beyond the higher
# one its cutoff lies, and the least distance between them.  Without the last, a group in
# which nearly all texts have the same value would reject any other.  Most texts repeat
# nothing, so the spread of repeated lines and words lies above the quartiles.
MEASURES = {
    "symbol_share": (0.25, 0.75, 3.0, 0.02),
    "mean_word_chars": (0.25, 0.75, 3.0, 1.0),
    "dup_line_share": (0.75, 0.99, 1.0, 0.25),
    "repeat_word_share": (0.75, 0.99, 1.0, 0.2),
    "capital_share": (0.25, 0.75, 3.0, 0.1),
    "shout_share": (0.25, 0.75, 3.0, 0.05),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts on which the rules are based; NULL counts as an empty text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that occur twice or more,
    the first occurrence included), further ``n_lines``, ``n_capitals`` and
    ``n_shouts`` (exclamation marks).  Columns of these names are replaced.

    Windows are compared by 64-bit hashes shortened by the bits of their
    position; for a text of 300 words two windows are confused once in 10^11.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(content, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    lines = F.filter(F.split(content, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    staged = (
        docs.withColumn("_words", words)
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", visible_length(content).cast("long"))
        .withColumn("n_symbols", (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_capitals", F.length(F.regexp_replace(content, r"[^\p{Lu}]+", "")).cast("long"))
        .withColumn("n_shouts", (F.length(content) - F.length(F.translate(content, "!", ""))).cast("long"))
        .withColumn("_bits", F.length(F.bin("n_words")))
        .withColumn("_low", F.expr("shiftleft(1L, _bits) - 1L"))
    )
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, at: F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2))
        .bitwiseAND(F.bitwise_not("_low")).bitwiseOR(at.cast("long")),
    )
    staged = staged.withColumn("_windows", F.sort_array(windows))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y) <= F.col("_low"), F.lit(False)) & F.coalesce(x.bitwiseXOR(y) >= 0, F.lit(False))

    twice = F.filter(
        "_windows", lambda x, i: same(x, F.get("_windows", i - 1)) | same(x, F.get("_windows", i + 1))
    )
    staged = staged.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_low")))))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda s, x: F.struct((s["n"] + F.least(x - s["last"], F.lit(3))).alias("n"), x.alias("last")),
        lambda s: s["n"],
    )
    return staged.withColumn("n_repeat_words", covered).drop("_words", "_lines", "_bits", "_low", "_windows", "_starts")


def _measured(stats: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return stats.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "mean_word_chars": share("word_chars", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "shout_share": share("n_shouts", "word_chars"),
    })


def adaptive_cutoffs(measured: DataFrame, min_rows: int) -> DataFrame:
    """One row per ``outer`` and ``inner`` group with a struct ``cutoff`` of every measure."""
    own = stage(
        measured.groupBy("outer", "inner").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_outer = own.groupBy(F.col("outer").alias("same")).agg(*merged)
    overall = own.agg(*merged)
    wide = F.struct("n", *MEASURES)
    joined = (
        own.select("outer", "inner", wide.alias("own"))
        .join(by_outer.select("same", wide.alias("language")), F.col("outer").eqNullSafe(F.col("same")), "left")
        .join(F.broadcast(overall.select(wide.alias("overall"))), F.lit(True), "left")
    )
    chosen = (
        F.when(F.col("own.n") >= min_rows, F.col("own"))
        .when(F.col("language.n") >= min_rows, F.col("language"))
        .otherwise(F.col("overall"))
    )

    def cutoff(measure: str) -> Column:
        low, high, spreads, least = MEASURES[measure]
        lower, upper = (F.kll_sketch_get_quantile_double(F.col(f"s.{measure}"), F.lit(q)) for q in (low, high))
        return (upper + F.greatest(F.lit(spreads) * (upper - lower), F.lit(least))).alias(measure)

    return joined.select("outer", "inner", chosen.alias("s")).select("outer", "inner", F.struct(*map(cutoff, MEASURES)).alias("cutoff"))


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    group: tuple[str, str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_rows: int = 200,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` holds the two fixed rules: fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` of them in repeated windows.  Cutoffs are
    learned from the other rows and a row is kept if it passes both.  NULL in a
    group column is a value like any other.  No row is dropped; the text column is.

    Whole texts count, however long.  Repeated rows are judged one by one, alike.  An empty
    table gives an empty result.  Columns named like the added ones are replaced; all others
    are kept, whatever their names.
    """
    added = {*COUNTS, *MEASURES, "base_failed", "failed_rules", "kept"}
    carried = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in added]
    outer, inner = group
    rows = docs.select(
        F.struct(*carried).alias("row"), F.col(outer).alias("outer"), F.col(inner).alias("inner"), F.col(text).alias("text")
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = _measured(stage(text_statistics(rows).drop("text").withColumn("base_failed", failed), "quality-statistics"))
    cutoffs = stage(adaptive_cutoffs(measured.where(~F.col("base_failed")), min_rows), "quality-cutoffs").toDF(
        "of_outer", "of_inner", "cutoff"
    )
    rules = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"cutoff.{m}"), F.lit(m)) for m in MEASURES]))
    return (
        measured.join(cutoffs, F.col("outer").eqNullSafe(F.col("of_outer")) & F.col("inner").eqNullSafe(F.col("of_inner")), "left")
        .withColumn("failed_rules", rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("row.*", *COUNTS, "base_failed", *MEASURES, "failed_rules", "kept")
    )
