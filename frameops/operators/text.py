"""Keyword counting and inverted indexes over line-oriented text.

A corpus is a table of ``(doc_id, line_no, line)``; a document is identified by
its file name and may span many rows. Tokens are maximal runs of characters
other than space, tab, LF, CR and form feed; case, punctuation and Unicode
form are kept, and keywords match tokens exactly.

Scaling notes: the corpus is never shuffled whole. Lines are tokenised in
place, and a bitmap of the keywords' hashes drops nearly all other tokens
before they become rows. The rest are semi-joined against the keyword set, and
only matched occurrences move through the shuffle, with a map-side partial
count. Re-ingested copies of a line are removed on the matched
occurrences, keyed by ``(doc_id, line_no, pos)``, rather than on the full
lines. ``keyword_postings`` builds one array per keyword whose length is the
number of matching documents; ``keyword_counts`` is the unbounded form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frameops.functions.columns import TOKEN_SEPARATOR_RUN
from frameops.operators.spatial import global_rank
from frameops.session import stored


# 64-bit words of the bitmap of keywords. Beyond some ten thousand keywords it lets more tokens
# through to the join, which decides.
BITMAP_WORDS = 2048
# Lines that one task splits into tokens and counts.
TASK_LINES = 50_000
# Terms of files that one task ranks.
TASK_TERMS = 500_000


def token_array(line: Column) -> Column:
    """Tokens of a line in order; a null line has none."""
    return F.filter(
        F.split(F.coalesce(line, F.lit("")), TOKEN_SEPARATOR_RUN), lambda t: t != F.lit("")
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` -> ``(doc_id, line_no, pos, token)``, ``pos`` from 1."""
    return lines.select(
        "doc_id", "line_no", F.posexplode(token_array(F.col("line"))).alias("pos0", "token")
    ).select("doc_id", "line_no", (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each of the ``(doc_id, line_no, line)`` rows once, in partitions that hold as many lines however large the corpus."""
    parts = max(1, -(-lines.count() // TASK_LINES))
    return lines.repartition(parts, "doc_id", "line_no").distinct()


def keyword_set(keyword_lists: DataFrame, list_id: int | None = None) -> DataFrame:
    """Distinct non-null, non-empty keywords, of one list or of all lists (``keyword`` column)."""
    kw = keyword_lists
    if list_id is not None:
        kw = kw.where(F.col("list_id") == F.lit(list_id))
    return kw.where(F.col("keyword").isNotNull() & (F.col("keyword") != F.lit(""))).select(
        "keyword"
    ).distinct()


def list_memberships(keyword_lists: DataFrame) -> DataFrame:
    """Distinct ``(list_id, keyword)`` pairs with usable keywords."""
    return keyword_lists.where(
        F.col("keyword").isNotNull() & (F.col("keyword") != F.lit(""))
    ).select("list_id", "keyword").distinct()


def _may_be_keyword(keywords: DataFrame):
    """A test of token columns that every keyword passes, and few other tokens do."""
    slot = F.xxhash64("keyword")
    word = F.pmod(F.shiftright(slot, 6), F.lit(BITMAP_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    words = dict(keywords.groupBy(word.cast("int")).agg(F.bit_or(bit)).collect())
    bitmap = F.lit([words.get(n, 0) for n in range(BITMAP_WORDS)]).cast("array<bigint>")

    def test(token: Column) -> Column:
        slot = F.xxhash64(token)
        word = F.get(bitmap, F.pmod(F.shiftright(slot, 6), F.lit(BITMAP_WORDS)).cast("int"))
        return F.getbit(word, slot.bitwiseAND(63).cast("int")) == 1

    return test


def keyword_occurrences(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Matched token occurrences ``(keyword, doc_id, line_no, pos)``, each counted once.

    ``lines`` may hold re-ingested copies of a line (same ``doc_id`` and
    ``line_no``, identical text); they collapse here.
    """
    may_be_keyword = _may_be_keyword(keywords)
    placed = F.transform(token_array(F.col("line")), lambda token, n: F.struct((n + 1).alias("pos"), token.alias("token")))
    tokens = lines.select("doc_id", "line_no", F.inline(F.filter(placed, lambda t: may_be_keyword(t["token"]))))
    kw = keywords.select(F.col("keyword").alias("token"))
    matched = tokens.join(kw, "token", "left_semi")
    # The token is fixed by (doc_id, line_no, pos), so a plain distinct over all four
    # columns drops the copies with a hash aggregate, without sorting.
    return matched.select(F.col("token").alias("keyword"), "doc_id", "line_no", "pos").distinct()


def keyword_counts(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, doc_id, tf)``: occurrences of each keyword per document, ``tf > 0`` only."""
    return (
        keyword_occurrences(lines, keywords)
        .groupBy("keyword", "doc_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def keyword_counts_by_list(lines: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """``(list_id, keyword, doc_id, tf)`` for every list at once, in one pass over the corpus.

    Counting runs once per distinct keyword; list membership is joined last,
    so a keyword in many lists is not counted many times.
    """
    counts = keyword_counts(lines, keyword_set(keyword_lists))
    members = list_memberships(keyword_lists)
    return members.join(counts, "keyword").select("list_id", "keyword", "doc_id", "tf")


def keyword_postings(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Inverted index: ``by + (keyword, postings)`` with postings sorted by ``doc_id``.

    ``postings`` is ``array<struct<doc_id string, tf long>>`` in ascending
    binary ``doc_id`` order.
    """
    return counts.groupBy(*by, "keyword").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )


def posting_line(keyword: Column, postings: Column) -> Column:
    """``keyword<TAB>doc tf doc tf `` -- each posting followed by a space."""
    return F.concat(
        keyword,
        F.lit("\t"),
        F.array_join(
            F.transform(
                postings,
                lambda p: F.concat(p["doc_id"], F.lit(" "), p["tf"].cast("string"), F.lit(" ")),
            ),
            "",
        ),
    )


def keyword_file_stats(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, matches, files)``: matches and distinct files of each keyword.

    Both are exact: one row for each keyword and file is all that is shuffled.
    """
    per_file = keyword_occurrences(lines, keywords).groupBy("keyword", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("keyword").agg(F.sum("n").alias("matches"), F.count(F.lit(1)).alias("files"))


def tf_idf(counts: DataFrame, term: str, files: int) -> DataFrame:
    """``counts`` ``(<term>, doc_id, tf)`` with ``score``: ``tf * ln(files / files with the term)``, in millionths.

    ``counts`` is read twice, so it should be a stored table.
    """
    spread = stored(counts.groupBy(term).agg(F.count(F.lit(1)).alias("df")), "files-per-term")
    score = F.col("tf") * F.log(F.lit(float(files)) / F.col("df"))
    return counts.join(spread, term).select(*counts.columns, F.round(score, 6).alias("score"))


def ranked_files(spark: SparkSession, counts: DataFrame, members: DataFrame, files: int) -> DataFrame:
    """``(list_id, doc_id, score, rank)``: files by the summed TF-IDF of the keywords of each list.

    ``counts`` holds ``(keyword, doc_id, tf)`` and ``members`` ``(list_id, keyword)``.
    Scores are summed in whole millionths, so their order does not depend on
    that of the sum. Ranks come from range partitions, so no task holds all
    files of a list.
    """
    weighed = tf_idf(stored(counts, "keyword-counts"), "keyword", files)
    micros = F.round(F.col("score") * 1_000_000).cast("bigint")
    scores = weighed.join(members, "keyword").groupBy("list_id", "doc_id").agg((-F.sum(micros)).alias("below"))
    ranked = global_rank(spark, stored(scores, "file-scores"), ["list_id", "below", "doc_id"])
    first = ranked.groupBy("list_id").agg(F.min("rank").alias("first"))
    return ranked.join(first, "list_id").select(
        "list_id", "doc_id", (-F.col("below") / 1_000_000.0).alias("score"),
        (F.col("rank") - F.col("first") + 1).cast("int").alias("rank"),
    )


def key_terms(lines: DataFrame, files: int, k: int = 10) -> DataFrame:
    """``(doc_id, rank, token, tf, score)``: the ``k`` tokens of each file with the highest TF-IDF.

    ``lines`` must hold each line once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = stored(tokenize(lines).groupBy("token", "doc_id").agg(F.count(F.lit(1)).alias("tf")), "token-counts")
    # Stored counts are so compact that a task would read very many, and sort them all to find the first of each file.
    parts = max(1, -(-counts.count() // TASK_TERMS))
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), "token")
    ranked = tf_idf(counts, "token", files).repartition(parts, "token").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("doc_id", "rank", "token", "tf", "score")
