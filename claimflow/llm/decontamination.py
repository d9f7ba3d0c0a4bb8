"""Find benchmark texts in training documents with a positional inverted index.

A benchmark text is searched as phrases: its windows of consecutive words. Of each phrase the
rarest words in the corpus are looked up: the index holds their postings, that is documents and
positions. Taking from each position the word's offset in the phrase turns them into lists of
possible phrase starts, whose intersection leaves few places to compare word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import broadcast_if_small, saved
from claimflow.sources.tables import read_table

# What stands between words: ASCII other than letters and digits.
BETWEEN_WORDS = "[\\x00-/:-@\\[-`{-\\x7F]+"
# So many of a phrase's rarest words are intersected.
ANCHORS = 2


def _words(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def _lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def item_phrases(items: DataFrame, width: int) -> DataFrame:
    """``phrase`` (words joined by spaces), ``n`` words and ``item_ids`` that have it, for each
    run of ``width`` words. An item of fewer words, but not none, is one phrase."""
    words = F.filter(_words("text"), lambda w: w != "")
    windows = items.where("item_id IS NOT NULL").select("item_id", _lower(F.array_join(words, " ")).alias("text")).where("text <> ''").select("item_id", F.split("text", " ").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    phrases = windows.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("words"))
    return phrases.groupBy(F.array_join("words", " ").alias("phrase"), F.size("words").alias("n")).agg(F.collect_set("item_id").alias("item_ids"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc_id``, ``position`` of every occurrence of ``terms`` in any case.

    Positions count the parts that ``_words`` makes, from 1."""
    words = docs.select("doc_id", F.posexplode(_words("text")).alias("k", "word")).select("doc_id", (F.col("k") + 1).alias("position"), F.lower("word").alias("term"))
    return words.join(broadcast_if_small(terms), "term")


def phrase_matches(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Documents with what they hold of ``phrases`` (from ``item_phrases``).

    Returns ``doc_id``, ``words`` and ``matches``, an array of ``start``, ``n``, ``item_ids`` and
    ``exact``. An exact match is the phrase itself. With ``slop`` above 0 matches are runs that are up
    to ``slop`` words longer than the phrase and hold all its words in any order; ``start`` is where
    the phrase itself begins, or else the first such run. Every row of ``docs`` comes back.
    """
    phrases = saved(phrases.withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    parts = phrases.select("phrase_id", F.posexplode(F.split("phrase", " ")).alias("offset", "word")).select("phrase_id", "offset", F.lower("word").alias("term"))
    counts = saved(postings(docs, parts.select("term").distinct()).groupBy("term").agg(F.count("*").alias("frequency")), "term_counts")
    ranked = parts.join(counts, "term", "left").groupBy("phrase_id").agg(F.array_sort(F.collect_list(F.struct("frequency", "offset", "term"))).alias("all"), F.count("*").alias("n"), F.count("frequency").alias("found"))
    anchors = saved(ranked.where("n = found").select("phrase_id", "n", F.least("n", F.lit(ANCHORS)).alias("needed"), F.posexplode(F.slice("all", 1, ANCHORS)).alias("rank", "anchor")).select("phrase_id", "n", "needed", "rank", "anchor.offset", "anchor.term"), "anchors")
    index = saved(postings(docs, anchors.select("term").distinct()), "postings")

    # Words of a phrase lie at their offsets from its start. In any order they only lie in one run,
    # and so in one of two zones of that length.
    start = F.col("position") if slop else F.col("position") - F.col("offset")
    starts = index.join(broadcast_if_small(anchors), "term").select("doc_id", "phrase_id", "needed", "rank", "n", start.alias("start"))
    zone = F.floor(F.col("start") / (F.col("n") + slop)) if slop else F.col("start")
    near = starts.withColumn("zone", F.explode(F.array(zone, zone + 1) if slop else F.array(zone)))
    met = near.groupBy("doc_id", "phrase_id", "needed", "zone").agg(F.size(F.collect_set("rank")).alias("met"), F.collect_set(F.when(F.col("rank") == 0, F.col("start"))).alias("starts")).where("met = needed")
    places = met.select("doc_id", "phrase_id", F.explode("starts").alias("start")).distinct().join(broadcast_if_small(phrases), "phrase_id")
    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "phrase", "item_ids")).alias("places"))

    def checked(place: Column) -> Column:
        text = lambda start, n: _lower(F.array_join(F.slice("words", start, n), " "))
        start, close = place.start, F.lit(False)
        if slop:
            run = place.n + slop
            holds = lambda k: F.size(F.array_except(F.split(place.phrase, " "), F.split(text(k, run), " "))) == 0
            nearby = F.sequence(F.greatest(place.start - run + 1, F.lit(1)), place.start)
            found, whole = F.filter(nearby, holds), F.filter(nearby, lambda k: text(k, place.n) == place.phrase)
            start, close = F.coalesce(F.get(whole, F.lit(0)), F.get(found, F.lit(0)), F.lit(0)), F.size(found) > 0
        exact = (start > 0) & (text(F.greatest(start, F.lit(1)), place.n) == place.phrase)
        return F.struct(start.alias("start"), place.n.alias("n"), place.item_ids.alias("item_ids"), exact.alias("exact"), close.alias("close"))

    texts = docs.join(places, "doc_id", "left").select("doc_id", _words("text").alias("words"), F.coalesce("places", F.array().cast(places.schema["places"].dataType)).alias("places"))
    return texts.select("doc_id", "words", F.filter(F.transform("places", checked), lambda m: m.exact | m.close).alias("matches"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Words are runs of ASCII letters, digits and all other characters beyond ASCII;
    A-Z count as a-z. Returns for each row ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    phrase of ``width`` words that an item has too), ``item_ids`` of such items, sorted as text,
    and ``contaminated``. A null or empty text has no words; items without words or id match
    nothing.
    """
    docs = docs.select("doc_id", "text")
    matches = phrase_matches(docs, item_phrases(items.select("item_id", "text"), width))
    blank = lambda k: (F.element_at("words", k) == "").cast("long")
    n_words = F.size("words").cast("long") - blank(1) - F.when(F.size("words") > 1, blank(-1)).otherwise(0)
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m.start, m.start + m.n - 1))))
    item_ids = F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.transform(m.item_ids, lambda i: i.cast("string"))))))
    return matches.select("doc_id", n_words.alias("n_words"), F.size(hit).cast("long").alias("n_hit"), item_ids.alias("item_ids"), (F.size("matches") > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``, with a digest of the items found."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
