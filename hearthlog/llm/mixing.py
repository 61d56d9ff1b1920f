"""Mixing sources to target weights by Sainte-Laguë apportionment.

A source's words form blocks of equal size. Seats, one for each block that the mix
takes, go to the sources with the highest quotients votes / (2 * seats + 1), where
a source's votes are the words it should give. Which blocks fill the seats is drawn
with a seed: documents stand in random order, and a run of blocks is taken from a
random place on. Nearly all documents are therefore taken whole or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.columns import blank_words
from hearthlog.llm.staging import staged

#: Most words in a block, and blocks that even the smallest source has.
BLOCK_WORDS, MIN_BLOCKS = 64, 256
#: Words of one source that are drawn from together.
SHARD_WORDS = 20_000_000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Add `target` to sources (key, source, words): together `share` times all
    words, by weight, but none over `limit` times its own words. What a source
    can't give goes to the others by weight. Sources take the weights in turn, in
    code point order, null last. This orders the sources, not their documents."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sources.withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
    weighed = weighed.withColumn("most", limit * F.col("words")).withColumn("level", F.col("most") / F.col("weight"))
    rising = Window.orderBy("level", "key")
    everyone = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.withColumn("fair", (share * F.sum("words").over(everyone) - before) / left)
    common = F.max(F.when(F.col("fair") <= F.col("level") * (1 + 1e-12), F.col("fair"))).over(everyone)
    return leveled.withColumn("target", F.least("most", F.coalesce(common, F.col("level").cast("double")) * F.col("weight")))


def apportion(parties: DataFrame, block: int) -> DataFrame:
    """Add `seats` to parties (shard, key, votes, blocks, most_seats): the votes of
    a shard, in blocks, rounded and given to the highest quotients.

    A party's seats differ from its exact share by at most its part in all the
    roundings, so only quotients around that share need to be ranked."""
    shard = Window.partitionBy("shard")
    exact = F.col("votes") / block
    part = F.coalesce(F.col("votes") / F.nullif(F.sum("votes").over(shard), F.lit(0.0)), F.lit(0.0))
    reach = part * (F.count("*").over(shard) + 1) / 2 + 1
    bounded = parties.withColumns({
        "total": F.round(F.sum(exact).over(shard)).cast("long"),
        "low": F.least(F.greatest(F.floor(exact - reach), F.lit(0)), F.col("most_seats")).cast("long"),
        "high": F.least(F.ceil(exact + reach), F.col("most_seats")).cast("long"),
    }).withColumn("sure", F.sum("low").over(shard))
    asked = bounded.where("high > low and votes > 0").select("shard", "key", "total", "sure", F.explode(F.sequence("low", F.col("high") - 1)).alias("seat"), "votes")
    ranked = asked.withColumn("rank", F.row_number().over(shard.orderBy((F.col("votes") / (2 * F.col("seat") + 1)).desc(), "key")))
    won = ranked.where("rank <= total - sure").groupBy("shard", "key").agg(F.count("*").alias("won"))
    return bounded.join(won, ["shard", "key"], "left").withColumn("seats", F.col("low") + F.coalesce("won", F.lit(0))).drop("total", "low", "high", "sure", "won")


def _shared(begin: Column, end: Column, low: Column, high: Column) -> Column:
    """The words of a document (begin to end) in a range, counted from its start."""
    first, last = F.greatest(begin, low) - begin, F.least(end, high) - begin
    return F.when(last > first, F.struct(first.cast("long").alias("first"), last.cast("long").alias("last")))


def draw_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, limit: int = 2, seed: int = 0) -> DataFrame:
    """What the mix takes of each document (doc_id, text, source).

    Returns for each row doc_id, source, row_key, size (words), source_size, target
    (its source's words in the mix), copies (how often the whole text is taken),
    parts (ranges of words taken besides) and taken (words in all, at most `limit`
    times size). Null, empty and blank texts have no words and aren't taken. A null
    source is a source of its own. The draw depends on the rows and the seed alone.
    """
    sized = staged(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.size(blank_words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", "source").alias("row_key"),
        F.concat(F.when(F.col("source").isNull(), "-").otherwise("="), F.coalesce(F.col("source").cast("string"), F.lit(""))).alias("key"),
    ), "sizes")
    sources = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sources = staged(source_targets(sources, weights, share, limit).select("key", F.col("words").alias("source_size"), "target"), "targets")
    least = sources.where("source_size > 0").agg(F.min("source_size")).first()[0] or 1
    block = max(1, min(BLOCK_WORDS, least // MIN_BLOCKS))

    order = F.xxhash64(F.lit(seed), "row_key")
    spread = sized.join(sources, "key").withColumn("order", order).withColumn(
        "shard", F.pmod(F.xxhash64("order"), F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS)))
    parties = spread.groupBy("shard", "key").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    parties = parties.where("words > 0").select(
        "shard", "key", "words", (F.col("target") * F.col("words") / F.col("source_size")).alias("votes"),
        F.ceil(F.col("words") / block).alias("blocks"), (limit * F.ceil(F.col("words") / block)).alias("most_seats"),
    )
    quotas = staged(apportion(parties, block).select(
        "shard", "key", "words", (F.col("seats") / F.col("blocks")).cast("long").alias("copies"),
        (F.pmod(F.xxhash64(F.lit(seed), "key", "shard"), "blocks") * block).alias("low"),
        (F.col("seats") % F.col("blocks") * block).alias("span"), (F.col("blocks") * block).alias("round"),
    ), "quotas")

    line = Window.partitionBy("key", "shard").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = spread.withColumn("end", F.sum("size").over(line)).join(quotas, ["key", "shard"], "left")
    begin, end = F.col("end") - F.col("size"), F.col("end")
    parts = F.array_compact(F.array(
        _shared(begin, end, F.lit(0), F.col("low") + F.col("span") - F.col("round")), _shared(begin, end, F.col("low"), F.col("low") + F.col("span"))))
    return placed.withColumn("copies", F.coalesce("copies", F.lit(0))).withColumn("parts", F.coalesce(parts, F.array())).select(
        "doc_id", "source", "row_key", "size", "source_size", "target", "copies", "parts",
        (F.col("copies") * F.col("size") + F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])).alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.5, limit: int = 2, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of `docs`: a row for each time that a
    document is taken whole, and one for each part of it, its words joined by
    spaces and n_chars, if there is such a column, set to its length."""
    drawn = draw_mix(docs, weights, share, limit, seed).where("taken > 0")
    whole = lambda p: (p["first"] == 0) & (p["last"] == F.col("size"))
    takes = F.concat(F.array_repeat(F.lit(None).cast("struct<first:long,last:long>"), F.col("copies").cast("int")),
                     F.transform("parts", lambda p: F.when(~whole(p), p)))
    takes = drawn.dropDuplicates(["row_key"]).select(F.col("row_key").alias("_mix_key"), F.explode(takes).alias("_mix_take"))
    key = F.xxhash64(docs["doc_id"], docs["text"], docs["source"])
    text, take = docs["text"], F.col("_mix_take")
    part = F.array_join(F.slice(blank_words(text), (take["first"] + 1).cast("int"), (take["last"] - take["first"]).cast("int")), " ")
    rows = docs.join(takes, key == F.col("_mix_key")).withColumn("text", F.when(take.isNull(), text).otherwise(part))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(take.isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(*docs.columns)
