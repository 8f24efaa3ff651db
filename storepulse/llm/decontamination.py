"""Find benchmark passages in training texts with a positional inverted index.

The index lists where in the corpus each word of the benchmark stands. A
passage is searched for from its rarest words: where two of them stand as far
apart as in the passage, the corpus may hold it there, and only such places are
checked word by word. Common words are never joined with each other. All steps
are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.sizing import bounded_broadcast
from storepulse.llm.lineage import stored

#: Runs of other characters than digits, ASCII letters and all beyond ASCII part words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands after the last word of every document; no word has a blank.
END = "the end"


def _words(text: Column) -> Column:
    """The words of a text; the first and the last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def _lower(word: Column) -> Column:
    """A-Z in lower case; only words that have capitals are rewritten."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))


def benchmark_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per word of each item: ``item``, ``item_id``, ``at`` (from 0), ``n`` words, ``word``."""
    words = F.filter(_words(F.col(text_col)), lambda w: w != "")
    listed = items.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"), words.alias("w"))
    spread = listed.select("item", "item_id", F.size("w").alias("n"), F.posexplode("w").alias("at", "word"))
    return spread.withColumn("word", _lower(F.col("word")))


def positional_index(docs: DataFrame, vocabulary: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Where the words of ``vocabulary`` (``word``, ``term``) stand in ``docs``.

    Rows are ``doc``, a number of the row in ``docs``, ``pos`` and ``term``. Each
    document also has a row of term -1, whose ``pos`` is its number of words; only
    that row has the document's ``id``.
    """
    words = _words(F.col(text_col))
    parts = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), words.alias("w"))
    blanks = (F.element_at("w", 1) == "").cast("int") + (F.element_at("w", -1) == "").cast("int")
    count = F.greatest(F.size("w") - blanks, F.lit(0))
    spread = parts.select("doc", "id", count.alias("n"), F.posexplode(F.array_append("w", END)).alias("pos", "word"))
    spread = spread.withColumn("word", _lower(F.col("word")))
    ended = vocabulary.union(vocabulary.sparkSession.range(1).select(F.lit(END), F.lit(-1).cast("long")))
    postings = spread.join(bounded_broadcast(ended), "word")
    last = F.col("term") < 0
    return postings.select("doc", F.when(last, F.col("n")).otherwise(F.col("pos")).alias("pos"), "term", F.when(last, F.col("id")).alias("id"))


def search_terms(words: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The words of each item to search from: the two rarest of every window."""
    ranked = words.join(counts, "term", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    ahead = f"OVER (PARTITION BY item ORDER BY at ROWS BETWEEN CURRENT ROW AND {window - 1} FOLLOWING)"
    windows = ranked.withColumn("rare", F.expr(f"slice(array_sort(collect_list(struct(rows, at)) {ahead}), 1, 2)"))
    whole = windows.filter(F.col("at") + F.least("n", F.lit(window)) <= F.col("n"))
    chosen = whole.select("item", F.explode("rare.at").alias("at")).distinct()
    return words.join(chosen, ["item", "at"])


def _passages(index: DataFrame, words: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Stretches of documents (``first`` to ``last``) that repeat a window of an item."""
    likely = places.groupBy("doc", "item", "shift", "n").count().filter(F.col("count") >= F.least("n", F.lit(2)))
    likely = stored(likely.select("doc", "item", "shift"), "likely-places")
    listed = index.join(bounded_broadcast(likely.select("doc").distinct()), "doc", "left_semi")
    wanted = likely.join(words, "item").withColumn("pos", F.col("shift") + F.col("at"))
    met = listed.join(wanted, ["doc", "pos", "term"]).select("doc", "item", "item_id", "n", "shift", "pos").distinct()
    run = F.expr("pos - row_number() OVER (PARTITION BY doc, item, shift ORDER BY pos)")
    runs = met.withColumn("run", run).groupBy("doc", "item", "item_id", "n", "shift", "run")
    runs = runs.agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    return runs.filter(F.col("last") - F.col("first") + 1 >= F.least("n", F.lit(window)))


def _near(places: DataFrame, reach: int) -> DataFrame:
    """Items all of whose search terms stand within ``reach`` words, or twice the item's length, of a document."""
    pair = ["doc", "item"]
    whole = places.filter("terms > 1").groupBy(*pair, "terms").agg(F.count_distinct("at").alias("found"))
    placed = places.join(whole.filter("found = terms").select(pair), pair, "left_semi")
    # A stretch that starts at ``opens`` to ``pos`` has this place of the term and no earlier one, so each term counts once.
    before = F.expr("lag(pos) OVER (PARTITION BY doc, item, at ORDER BY pos)")
    opens = F.greatest(F.col("pos") - F.greatest(F.lit(reach), 2 * F.col("n")) + 1, F.coalesce(before + 1, F.lit(-(2**31))))
    ends = [(opens, 1), (F.col("pos") + 1, -1)]
    steps = F.array(*(F.struct(at.cast("long").alias("start"), F.lit(step).alias("step")) for at, step in ends))
    changes = placed.distinct().withColumn("steps", steps).select(*pair, "item_id", "terms", F.inline("steps"))
    met = F.expr("sum(step) OVER (PARTITION BY doc, item ORDER BY start, step ROWS UNBOUNDED PRECEDING)")
    return changes.withColumn("met", met).filter("met = terms").select("doc", "item_id").distinct()


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    reach: int = 50,
) -> DataFrame:
    """What each document has of the benchmark; one row per row of ``docs``.

    A phrase match is a run of ``window`` words of an item, or a whole shorter
    item, that a document repeats. ``n_words`` counts the document's words,
    ``n_hit`` those within phrase matches, ``n_items`` the items matched;
    ``items_sha256`` is the SHA-256 of their ids, sorted as text and joined by
    commas. ``n_near`` counts items without a phrase match whose rare words all
    stand within ``reach`` words, or within twice the item's length if that is more
    (proximity matches).

    Words are in lower case (A-Z). Null and empty texts have no words and match
    nothing. Each row is matched by itself, also where rows repeat an id or have none.
    Whole texts are searched, however long. Other columns are ignored.
    """
    words = stored(benchmark_words(items, item_col, item_text_col), "benchmark-words")
    terms = words.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term"))
    terms = stored(terms, "benchmark-terms")
    index = stored(positional_index(docs, terms, id_col, text_col), "index")
    words = words.join(terms, "word").select("item", "item_id", "n", "at", "term")
    counts = index.groupBy("term").agg(F.count("*").alias("rows"))
    search = stored(search_terms(words, counts, window), "search-terms")
    sizes = search.groupBy("item").agg(F.count("*").alias("terms"))
    places = index.drop("id").join(bounded_broadcast(search.join(sizes, "item")), "term")
    places = stored(places.withColumn("shift", F.col("pos") - F.col("at")), "places")

    found = stored(_passages(index, words, places, window), "passages")
    covered = "max(last) OVER (PARTITION BY doc ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest(F.coalesce(F.expr(covered), F.lit(-1)), F.col("first") - 1))
    hits = found.withColumn("fresh", fresh).groupBy("doc").agg(
        F.sum("fresh").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("ids")
    )
    near = _near(places, reach).join(found.select("doc", "item_id").distinct(), ["doc", "item_id"], "left_anti")
    near = near.groupBy("doc").agg(F.count("*").alias("n_near"))
    totals = index.filter("term = -1").select("doc", "id", F.col("pos").cast("long").alias("n_words"))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return (
        totals.join(hits, "doc", "left")
        .join(near, "doc", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(ids), ",").cast("binary"), 256).alias("items_sha256"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )


def contaminated(one_in: int = 20) -> Column:
    """Whether at least one in so many words of a document stands in a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
