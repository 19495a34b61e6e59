"""Removal of passages that repeat across a corpus, by winnowing over line hashes.

For every line, the windows from it on and up to it that just cover a minimum number of
words are represented by the smallest line hash in them. Two passages that share that
many words in whole lines share such windows, so they share their fingerprints, wherever
each starts: nothing of that length can be missed, and neighbouring windows mostly choose
the same line. Fingerprints met at more than one position point to candidate windows;
windows with equal lines match, and those that touch are joined. Every line of a passage
lies in a window that starts or ends within it, so matches reach from its first line to
its last. The first occurrence stays and later ones are deleted.

All steps are built-in DataFrame functions. Only hashes and positions are shuffled,
and the texts once, to meet their deletions. Each occurrence is compared with the
first one only, so a passage that a third of the corpus shares costs one row for each.

What repeats grows with the corpus, though its files are small for their content. So the
joins ask for a merge join: a broadcast would gather it on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.session import materialize

MIN_WORDS = 50


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """key (doc_id, hash of the text), line, last, before, seed, content: the window of
    lines from ``line`` to ``last``, the last line before it that isn't blank (-1: none),
    its smallest line hash and a hash of all its lines."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    lines = docs.where("doc_id is not null and text is not null").select(
        key, F.posexplode(F.split("text", "\n")).alias("line", "s")
    )
    s = F.btrim("s", F.lit(" \r"))  # lines match whatever their line ends
    lines = lines.select(
        "key",
        "line",
        F.regexp_count("s", F.lit(r"\S+")).alias("words"),
        F.xxhash64(s).alias("h"),
        F.xxhash64(F.lit(1), s).alias("h2"),
    ).where("words > 0")
    # Rows that repeat with the same id and text count once and are treated alike.
    lines = lines.repartition("key").dropDuplicates(["key", "line"])
    by_line = Window.partitionBy("key").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.select(
        "*",
        F.coalesce(F.sum("words").over(by_line), F.lit(0)).alias("start"),
        F.coalesce(F.max("line").over(by_line), F.lit(-1)).alias("before"),
    ).withColumn("end", F.col("start") + F.col("words"))
    # Lines that start, or end, within min_words words: the shortest run that covers as many.
    ahead = Window.partitionBy("key").orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("key").orderBy("end").rangeBetween(1 - min_words, 0)

    def window(lines: WindowSpec, unless: Column) -> Column:
        found = F.struct(
            F.min("line").over(lines).alias("line"),
            F.max("line").over(lines).alias("last"),
            F.min("before").over(lines).alias("before"),
            F.min("h").over(lines).alias("seed"),
            F.xxhash64(F.collect_list("h2").over(lines)).alias("content"),
        )
        return F.when(F.sum("words").over(lines) - unless >= min_words, found)

    # A window back that needs its last line is also the window ahead of its first.
    both = lines.select("key", F.array(window(ahead, F.lit(0)), window(back, F.col("words"))).alias("w"))
    return both.select("key", F.explode(F.array_compact("w")).alias("w")).select("key", "w.*")


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """key (doc_id, hash of the text), runs: the runs of lines (first, last; from 0) of
    each document that repeat an earlier passage, in order and without overlap; blank
    lines between two that repeat belong to the run."""
    windows = materialize(spark, _windows(docs, min_words), "line-windows")
    at = F.struct("key", "line")
    shared = windows.groupBy("seed").agg(F.min(at).alias("a"), F.max(at).alias("b")).where("a <> b")
    shared = materialize(spark, shared.select("seed"), "line-seeds")
    candidates = windows.hint("merge").join(shared, "seed", "left_semi")
    first = candidates.groupBy("seed", "content").agg(F.min(at).alias("first"), F.count("*").alias("n"))
    first = materialize(spark, first.where("n > 1").drop("n"), "line-passages")
    later = windows.hint("merge").join(first, ["seed", "content"]).where(at != F.col("first"))
    found = later.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("line").alias("first"), "last", "before"))).alias("runs")
    )
    return found.select("key", _merged("runs").alias("runs"))


def _merged(runs: str) -> Column:
    """Sorted runs joined where they overlap or only blank lines are between them. Windows
    of one document end in the order in which they start, so a run opens where the one
    before has ended, and closes where the next one opens."""
    return F.expr(f"""
        transform(array({runs}), r -> transform(
            array(filter(r, (x, i) -> i = 0 or x.before > r[i - 1].last),
                  filter(r, (x, i) -> i = size(r) - 1 or r[i + 1].before > x.last)), x -> x))
    """).getItem(0)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines of passages that occurred before.

    A passage is a run of whole lines with at least ``min_words`` words; lines are
    compared without surrounding blanks. It stays where it occurs first, in order of
    doc_id and line, and goes from everywhere else, the same document included. Needs
    columns doc_id and text and returns all columns and rows; a text of which every line
    repeats becomes empty, null texts and rows without doc_id stay as they are.
    """
    runs = repeated_runs(spark, docs, min_words)
    rows = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    )
    joined = rows.hint("merge").join(runs, "key", "left")
    kept = F.expr("""
        transform(array(split(row.text, '\\n')), lines -> array_join(flatten(transform(
            sequence(0, size(runs[0])),
            i -> slice(lines,
                       if(i = 0, 0, runs[1][i - 1].last + 1) + 1,
                       if(i = size(runs[0]), size(lines), runs[0][i].first)
                       - if(i = 0, 0, runs[1][i - 1].last + 1)))), '\\n'))[0]
    """)
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
