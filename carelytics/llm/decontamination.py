"""Finding benchmark passages in training documents by winnowed fingerprints.

Every run of FINGERPRINT words has a hash, and of each window of consecutive
hashes the smallest is kept. Two texts that share WINDOW words in a row share
at least one full window of hashes and so keep the same smallest one: no such
passage can be missed, though only a fraction of the hashes is compared. The
few documents that share a fingerprint are then compared word for word.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelytics.session import Intermediates

# Words per matched window, and words per fingerprinted run.
WINDOW = 13
FINGERPRINT = 5

# Separators are all ASCII characters but letters and digits.
_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(folded, _SEPARATORS), lambda w: w != "")


def _runs(items: Column, size: int, value) -> Column:
    """``value`` of every run of ``size`` consecutive items; none if there are fewer."""
    last = F.size(items) - F.lit(size)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, value)


def with_fingerprints(rows: DataFrame, column: str, window: int = WINDOW, run: int = FINGERPRINT) -> DataFrame:
    """Add ``column``: the distinct smallest hashes of all windows of consecutive runs in the column ``words``.

    Word hashes and run hashes are columns of their own, so that each is computed once.
    """
    hashed = rows.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    runs = _runs(F.col("_hashes"), run, lambda i: F.xxhash64(*[F.get("_hashes", i + F.lit(k)) for k in range(run)]))
    width = window - run + 1
    smallest = _runs(F.col("_runs"), width, lambda i: F.least(*[F.get("_runs", i + F.lit(k)) for k in range(width)]))
    return hashed.withColumn("_runs", runs).withColumn(column, F.array_distinct(smallest)).drop("_hashes", "_runs")


def _spans(words: Column, size: int) -> Column:
    """Start and text of every run of ``size`` words."""
    return _runs(words, size, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i + 1, size), " ").alias("span")))


def _whole_marks(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, as of a benchmark item of that many."""
    return _runs(words, size, lambda i: F.xxhash64(F.lit(size), F.array_join(F.slice(words, i + 1, size), " ")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_share: float = 0.05,
) -> DataFrame:
    """How much of each document also stands in the benchmark.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    Benchmark items (``item_id, text``) are matched by every run of 13 words;
    an item of fewer words is matched whole. A document's word is hit if any
    match covers it, and the document is contaminated if hits make up at least
    ``min_share`` of its words. Null and wordless texts match nothing. Rows
    equal in id and text are each returned.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("digest")
    )
    tables = Intermediates()
    items = tables.store(benchmark.select("item_id", words_of(F.col("text")).alias("words")), "benchmark-words")
    items = items.withColumn("n", F.size("words")).where("n > 0")
    size = F.least(F.col("n"), F.lit(WINDOW))
    spans = tables.store(
        items.select("item_id", size.alias("size"), F.explode(_spans(F.col("words"), size)).alias("s"))
        .select("item_id", "size", "s.span")
        .distinct(),
        "benchmark-spans",
    )
    lengths = [r["size"] for r in spans.select("size").distinct().collect()]
    # Stored before it is exploded: the optimizer would else compute the hashes anew for every element.
    marks = tables.store(with_fingerprints(items.where(F.col("n") >= WINDOW), "marks").select("marks"), "benchmark-fingerprints")
    marks = marks.select(F.explode("marks").alias("mark"))
    # Items shorter than a window have one mark for the whole of them.
    short = [n for n in lengths if n < WINDOW]
    whole = items.where(F.col("n") < WINDOW).select(F.xxhash64("n", F.array_join("words", " ")).alias("mark"))
    marks = tables.store(marks.unionByName(whole).distinct(), "benchmark-marks")

    parsed = texts.select("doc_id", "digest", words_of(F.col("text")).alias("words"))
    parsed = with_fingerprints(parsed, "own")
    own_marks = F.col("own")
    for n in short:
        own_marks = F.concat(own_marks, F.array_distinct(_whole_marks(F.col("words"), n)))
    marked = tables.store(parsed.select("doc_id", "digest", F.size("words").alias("n_words"), own_marks.alias("marks")), "marks")
    suspects = tables.store(
        marked.select("doc_id", "digest", F.explode("marks").alias("mark"))
        .join(marks, "mark", "left_semi")
        .select("doc_id", "digest")
        .distinct(),
        "suspects",
    )

    def same_row(left: DataFrame, right: DataFrame) -> Column:
        return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["digest"] == right["digest"])

    read_again = texts.join(suspects, same_row(texts, suspects), "left_semi").dropDuplicates(["doc_id", "digest"])
    words = tables.store(read_again.select("doc_id", "digest", words_of(F.col("text")).alias("words")), "suspect-words")
    found = [
        words.select("doc_id", "digest", F.lit(n).alias("size"), F.explode(_spans(F.col("words"), n)).alias("s")).select(
            "doc_id", "digest", "size", "s.start", "s.span"
        )
        for n in lengths
    ]
    nothing = parsed.select("doc_id", F.lit(0).cast("bigint").alias("n_hit"), "digest").limit(0)
    if found:
        places = found[0]
        for more in found[1:]:
            places = places.unionByName(more)
        shared = spans.select("size", "span").distinct()
        matches = tables.store(places.join(shared, ["size", "span"]), "matches")
        row = ["doc_id", "digest"]
        before = Window.partitionBy(*row).orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
        end = F.col("start") + F.col("size")
        new = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
        hits = matches.withColumn("new", new).groupBy(*row).agg(F.sum("new").alias("n_hit"))
        named = (
            matches.select(*row, "size", "span").distinct().join(spans, ["size", "span"]).select(*row, F.col("item_id").cast("string").alias("item")).distinct()
        )
        listed = named.groupBy(*row).agg(F.sort_array(F.collect_list("item")).alias("items"))
        verdicts = tables.store(
            hits.join(listed, hits["doc_id"].eqNullSafe(listed["doc_id"]) & (hits["digest"] == listed["digest"])).select(
                hits["doc_id"], hits["digest"], "n_hit", "items"
            ),
            "contaminated",
        )
    else:
        verdicts = nothing.withColumn("items", F.array().cast("array<string>"))
    counts = tables.store(marked.select("doc_id", "digest", "n_words"), "word-counts")
    tables.keep_only(counts, verdicts)
    items_found = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("bigint")
    return counts.join(verdicts, same_row(counts, verdicts), "left").select(
        counts["doc_id"],
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items_found).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.lit(min_share) * F.col("n_words"))).alias("contaminated"),
    )
