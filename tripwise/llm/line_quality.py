"""Rule-based quality filter: basic counts of a text, and lines that a host repeats across documents.

Everything is built from Spark's own functions.  A line that occurs in many
documents of one host is furniture (menus, notices, licences).  Such lines are
discounted, and a document that consists mostly of them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.session import materialised

#: A host's line is removed if it is in at least this many of the host's distinct texts ...
MIN_DOCUMENTS = 3
#: ... and in this many for each square root of their number: in 5% of 100, 0.5% of 10,000 and 0.05% of a million texts.
#: A share alone would miss the menu of one section of a large host; a number alone would remove what people happen to repeat there.
PER_ROOT = 0.5
#: A document is depleted if less than this share of its word characters is left.
MIN_LEFT = 0.5
#: Fewer words than this fail.
MIN_WORDS = 10
#: More than this percentage of words inside repeated five-word windows fails.
MAX_REPEATED_PERCENT = 20

_SPACES = "\t\n\x0b\x0c\r"
_WINDOW = 5


def _without_space(text: Column) -> Column:
    return F.translate(text, " " + _SPACES, "")


def _normalised(line: Column) -> Column:
    """A line for comparison: lower case, each digit as 0, white space dropped."""
    return F.translate(F.lower(_without_space(line)), "123456789", "000000000")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of anything but ASCII white space.  A line counts as duplicate if it
    has a word and equals an earlier line of the text; a word counts as repeated if it
    lies in a five-word window found twice or more in the text.  A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: _without_space(x) != "")
    step = docs.select(
        "*",
        F.transform(F.array_remove(F.split(F.translate(whole, _SPACES, " " * 5), " "), ""), lambda w: F.xxhash64(w)).alias("__words"),
        F.length(_without_space(whole)).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("__lines"),
    )
    n = F.size("__words")
    starts = F.when(n >= _WINDOW, F.sequence(F.lit(1), n - (_WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    step = step.withColumns({
        "n_words": n.cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, _WINDOW))),
    }).drop("__words", "__lines")
    # few texts repeat a window, so only those sort their windows to find where
    once = F.size(F.array_distinct("__windows")) == F.size("__windows")
    pairs = F.when(~once, F.array_sort(F.transform("__windows", lambda x, i: F.struct(x.alias("h"), i.alias("at")))))
    step = step.withColumn("__pairs", pairs).drop("__windows")
    twice = F.filter("__pairs", lambda x, i: (x["h"] == F.get("__pairs", i - 1)["h"]) | (x["h"] == F.get("__pairs", i + 1)["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-_WINDOW).alias("last")),
        lambda have, at: F.struct((have["n"] + F.least(F.lit(_WINDOW), at - have["last"])).alias("n"), at.alias("last")),
        lambda have: have["n"],
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__pairs")


def quality_verdicts(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The columns of ``docs`` but its text, with :func:`text_counts`, ``base_failed``, ``left_share`` and ``kept``.

    ``base_failed`` marks texts of fewer than :data:`MIN_WORDS` words or with over
    :data:`MAX_REPEATED_PERCENT` percent of their words in repeated windows.
    ``left_share`` is the share of word characters left once lines that are frequent at
    the document's host are removed (1 for a text without words); ``kept`` needs at
    least :data:`MIN_LEFT`.  Equal texts count as one document, so a page delivered many
    times does not make its own lines frequent.  A null host is a host of its own.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: _without_space(x) != "")
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(_normalised(x)).alias("line"), F.length(_without_space(x)).alias("chars")))
    counted = text_counts(docs.withColumns({"__host": F.xxhash64(F.lit(1), F.col(host)), "__text": F.xxhash64(text), "__hashed": hashed}), text)
    rows = materialised(counted.drop(text), "counts")

    used = rows.select("__host", "__text", F.explode("__hashed").alias("l")).select("__host", "__text", "l.line", "l.chars")
    per_text = used.groupBy("__host", "__text", "line").agg(F.sum("chars").alias("chars"), F.count("*").alias("n"))
    spread = per_text.groupBy("__host", "line").agg(F.count("*").alias("documents"))
    hosts = rows.select("__host", "__text").distinct().groupBy("__host").agg(F.count("*").alias("texts"))
    often = F.col("documents") >= PER_ROOT * F.sqrt("texts")
    frequent = spread.where(F.col("documents") >= MIN_DOCUMENTS).join(hosts, "__host").where(often)
    copies = rows.groupBy("__host", "__text").agg(F.count("*").alias("copies"))
    cut = per_text.join(frequent.select("__host", "line"), ["__host", "line"]).groupBy("__host", "__text").agg(F.sum("chars").alias("cut"))
    cut = cut.join(copies, ["__host", "__text"]).select("__host", "__text", (F.col("cut") / F.col("copies")).alias("__cut"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.when(F.col("word_chars") > 0, 1 - F.coalesce("__cut", F.lit(0)) / F.col("word_chars")).otherwise(F.lit(1.0))
    judged = rows.join(cut, ["__host", "__text"], "left").withColumns({"base_failed": failed, "left_share": left})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= MIN_LEFT)).drop("__host", "__text", "__hashed", "__cut")
