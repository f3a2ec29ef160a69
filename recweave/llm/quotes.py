"""Reply threads from messages that quote each other: quotes are linked to the message they come from, and removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recweave.llm.ranking import range_count, with_rank


def passages(text: Column) -> Column:
    """A message's passages in order: runs of lines with the same number of quote marks, with that ``level``.

    ``text`` has the lines without their marks; ``key`` is a hash that ignores case and white space, and ``parts`` has
    such hashes of the passage, its paragraphs and its lines. Marks are ``>`` at the start of a line, with or without
    spaces between them. Blank lines belong to the passage around them.
    """
    lines = F.transform(
        F.split(text, "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, r"^\s*((?:>\s?)*)", 1), r"\s", "")).alias("level"),
            F.regexp_replace(line, r"^\s*(?:>\s?)+", "").alias("text"),
        ),
    )

    def add(done: Column, line: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["level"].alias("level"), F.concat(last["text"], F.lit("\n"), line["text"]).alias("text"))
        goes_on = (F.size(done) > 0) & ((F.trim(line["text"]) == "") | (F.try_element_at(done, F.lit(-1))["level"] == line["level"]))
        return F.when(goes_on, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(line)))

    runs = F.aggregate(lines, F.array().cast("array<struct<level:int,text:string>>"), add)

    def words(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))

    def parts(text: Column) -> Column:
        pieces = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
        return F.array_distinct(F.transform(F.filter(F.transform(pieces, words), lambda w: w != ""), lambda w: F.xxhash64(w)))

    full = F.filter(runs, lambda p: words(p["text"]) != "")
    return F.transform(
        full,
        lambda p: F.struct(
            p["level"].alias("level"), p["text"].alias("text"), F.xxhash64(words(p["text"])).alias("key"), parts(p["text"]).alias("parts")
        ),
    )


def linked_messages(messages: DataFrame, thread: str = "conv_id", order: str = "turn") -> DataFrame:
    """``messages`` (a thread id, an ascending number in it and ``text``) as conversations in reply order, without quotes.

    Each quoted passage is looked up among what earlier messages of the thread wrote themselves: whole, by paragraph and
    by line, so a quote may be trimmed. Each part comes from the first message that wrote it, and the passage from the
    latest of these: no message before that one wrote all the parts. A message answers the latest original of its outermost quotes. Adds ``own_text``,
    ``reply_to`` (the order number of the answered message, or null), ``n_quotes``, ``n_linked``, ``quote_depth`` and
    ``position``, a place in the thread (from 0) that comes after that of the answered message.

    Only one original stands for a passage, so a text that everybody quotes or repeats never multiplies rows. Null and
    empty texts quote nothing and have an empty own text. Rows with a null thread or number are kept and not linked.
    Repeated rows are kept. Columns of the same names as the new ones are replaced.
    """
    new = ["own_text", "reply_to", "n_quotes", "n_linked", "quote_depth", "position"]
    messages = messages.drop(*new)
    named = messages.withColumn("_id", F.xxhash64(F.struct(*messages.columns)))
    split = passages(F.coalesce("text", F.lit("")))
    parsed = named.select("_id", F.col(thread).alias("_thread"), F.col(order).alias("_order"), F.explode(split).alias("p"))
    parsed = parsed.select("_id", "_thread", "_order", "p.level", "p.key", F.explode("p.parts").alias("part"))
    own = parsed.where("level = 0").groupBy("_thread", "part").agg(F.min("_order").alias("_first"))
    asked = parsed.where("level > 0").distinct()
    met = asked.join(own, ["_thread", "part"], "left").withColumn("_first", F.when(F.col("_first") < F.col("_order"), F.col("_first")))
    passage = F.struct("level", "key")
    links = met.groupBy("_id").agg(
        F.max(F.when(F.col("level") == 1, F.col("_first"))).alias("reply_to"),
        F.size(F.collect_set(passage)).alias("n_quotes"),
        F.size(F.collect_set(F.when(F.col("_first").isNotNull(), passage))).alias("n_linked"),
        F.max("level").alias("quote_depth"),
    )
    written = F.transform(F.filter(split, lambda p: p["level"] == 0), lambda p: F.trim(p["text"]))
    whole = named.withColumn("own_text", F.array_join(written, "\n")).join(links, "_id", "left")
    last = messages.groupBy(F.col(thread).alias("_thread")).agg(F.max(order).alias("_last"))
    whole = whole.join(last, F.col(thread).eqNullSafe(F.col("_thread")), "left")
    place = F.least(F.greatest(F.coalesce(F.col(order) / (F.col("_last") + 1), F.lit(0.0)), F.lit(0.0)), F.lit(0.999999))
    whole = whole.withColumn("_place", place)
    ranked = with_rank(whole, [thread], "_place", [order, "_id"], range_count(messages, messages.count()), "position")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_quotes", "n_linked", "quote_depth")]
    return ranked.select(*messages.columns, "own_text", "reply_to", *counts, "position")
