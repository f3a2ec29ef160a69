"""Benchmark questions inside documents, also with other numbers, names or units than the benchmark has."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
# Shares of an item's windows that a document must have: with the item's own values, or with others.
LEAST_SHARE = 0.5
LEAST_SHARE_CHANGED = 0.8
# Benchmark windows joined at once. A larger benchmark is joined in blocks of this many.
BLOCK = 500_000
UNITS = "mm cm km m kg mg g lb lbs oz ml l litres liters miles mile feet ft inches hours hour minutes minute seconds days weeks months years dollars euros cents percent degrees"
NUMBER = r"\p{N}+(?:[.,:/_]\p{N}+)*"
# Any capitalised word can be a name, also at the start of a sentence. Names in a row are one name, with titles and initials.
NAME = r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}'_.-]*"
BETWEEN_NAMES = r"(?<![\p{L}\p{N}])((?:Mr|Mrs|Ms|Dr|Prof|St|\p{Lu})\.|\p{Lu}[\p{L}'-]*) (?=\p{Lu})"
BETWEEN_NUMBERS = r"(?<=\p{N}) (?=\p{N})"


def squeezed(text: Column | str) -> Column:
    """Words separated by single spaces; names in a row, and numbers in a row, are joined to one word."""
    words = F.trim(F.regexp_replace(text, r"[\s ]+", " "))
    return F.regexp_replace(F.regexp_replace(words, BETWEEN_NAMES, "$1_"), BETWEEN_NUMBERS, "_")


def template(text: Column | str) -> Column:
    """The text's words with numbers, names and units replaced by #n, #a and #u; case and punctuation do not count."""
    out = F.regexp_replace(F.regexp_replace(text, NAME, "#a"), NUMBER, "#n")
    out = F.regexp_replace(F.lower(out), r"[^\p{L}\p{M}# ]+", "")
    return F.split(F.regexp_replace(out, rf"(?<=#n )(?:{'|'.join(UNITS.split())})(?= |$)", "#u"), " ")


def plain(text: Column | str) -> Column:
    """The text's words, place by place as in its template, without case and punctuation."""
    return F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N} ]+", ""), " ")


def window_keys(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, in order."""

    def keys(w: Column) -> Column:
        places = F.when(F.size(w) >= size, F.sequence(F.lit(1), F.size(w) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.slice(w, i, size)))

    # As the variable of a function the words are worked out once, and not again for each window.
    return F.flatten(F.transform(F.array(words), keys))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The pairs of ``documents`` (doc_id, text) and ``benchmark`` (item_id, text) where the document has the item.

    Both texts become templates; windows of eight template words are joined by hash. Matches are counted by how far
    the document's window lies from the item's, so they must line up. A document has an item when half of the item's
    windows line up and the slots in them hold the item's own values, or four fifths do and the values were exchanged
    consistently: each value of the item always for the same other value, and no two for one.

    Returns doc_id, item_id, share (of the item's windows), changed (number of exchanged values). Items of fewer than
    eight words are compared whole. Null or empty texts, null ids and items without a literal word match nothing.
    Repeated rows give one pair. The benchmark is broadcast in blocks of bounded size.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", squeezed("text").alias("item"))
    items = items.withColumn("words", template("item")).where("item <> ''").dropDuplicates(["item_id", "item"])
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect()]
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", squeezed("text").alias("text"))
    found = None
    for size in sizes:
        of_size = items.where(F.least(F.size("words"), F.lit(WINDOW)) == size)
        literal = F.exists("words", lambda w: ~w.startswith("#") & (w != ""))
        windows = of_size.where(literal).select("item_id", "item", F.posexplode(window_keys(F.col("words"), size)).alias("place", "key"))
        windows = windows.select("item_id", F.xxhash64("item").alias("version"), "place", "key")
        blocks = max(1, math.ceil(windows.count() / BLOCK))
        keys = texts.select("doc_id", F.posexplode(window_keys(template("text"), size)).alias("at", "key"))
        for block in range(blocks):
            some = windows.where(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks)) == block)
            met = keys.join(F.broadcast(some), "key").select("doc_id", "item_id", "version", (F.col("at") - F.col("place")).alias("shift"), "place")
            found = met if found is None else found.union(met)
    if found is None:
        return documents.select("doc_id").limit(0).join(benchmark.select("item_id").limit(0)).selectExpr("*", "0.0D share", "0L changed")
    lined = found.groupBy("doc_id", "item_id", "version", "shift").agg(F.collect_set("place").alias("places"))
    totals = items.select("item_id", F.xxhash64("item").alias("version"), "item", "words")
    total = F.greatest(F.size("words") - WINDOW + 1, F.lit(1))
    lined = lined.join(totals, ["item_id", "version"]).withColumn("share", F.size("places") / total).where(F.col("share") >= LEAST_SHARE)
    both = lined.join(texts.dropDuplicates(["doc_id", "text"]), "doc_id")
    # Slots are compared where a matching window covers them; the rest of the item need not be in the document.
    skip = F.greatest(-F.col("shift"), F.lit(0))
    here = F.slice(plain("text"), F.col("shift") + skip + 1, F.size("words"))
    own = [F.slice(words, skip + 1, F.size("words")).alias(name) for words, name in ((F.col("words"), "w"), (plain("item"), "a"))]
    zipped = F.arrays_zip(*own, here.alias("b"), F.sequence(skip, F.size("words") - 1).alias("at"))

    def covered(z: Column) -> Column:
        return F.exists("places", lambda place: (place <= z["at"]) & (z["at"] < place + WINDOW))

    def value(z: Column) -> Column:
        """The document's value; names or numbers directly before or after the item are no part of it."""
        first = (z["at"] == 0) & z["b"].endswith(z["a"])
        last = (z["at"] == F.size("words") - 1) & z["b"].startswith(z["a"])
        return F.when(first | last, z["a"]).otherwise(z["b"])

    slots = F.filter(zipped, lambda z: z["w"].startswith("#") & z["b"].isNotNull() & covered(z))
    pairs = F.array_distinct(F.transform(slots, lambda z: F.struct(z["a"].alias("a"), value(z).alias("b"))))
    both = both.withColumn("slots", pairs)

    def values(name: str) -> Column:
        return F.size(F.array_distinct(F.transform("slots", lambda z: z[name])))

    changed = F.size(F.filter("slots", lambda z: z["a"] != z["b"])).cast("long")
    consistent = (values("a") == F.size("slots")) & (values("b") == F.size("slots"))
    both = both.withColumn("changed", changed).where((changed == 0) | (consistent & (F.col("share") >= LEAST_SHARE_CHANGED)))
    best = F.max(F.struct("share", (-F.col("changed")).alias("kept"))).alias("best")
    return both.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.share", (-F.col("best.kept")).alias("changed"))
