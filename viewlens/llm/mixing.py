"""Mixing sources to target weights: how much of every document goes into a training mix.

1. ``share_words`` splits a budget of words among the sources by weight.  A source is
   repeated ``epochs`` times at most; what it can't supply goes to the others by weight.
2. ``take_words`` reaches each source's target exactly.  Every document is taken as often as
   the target holds the whole source.  For the rest, documents are put in random order by a
   hash, sizes are summed up in that order over all tasks, and the order is cut where the
   budget ends, if need be within a document.
3. ``mixed_texts`` makes the texts of the mix.

A word is a run without white space.  A document without text or words has size 0 and adds
nothing.  Documents without a source form one of their own.  Rows that repeat a
``doc_id`` count one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.ordering import running_sums, sort_in_parts
from viewlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating; the mix's size as a share of all words.
WEIGHTS, SHARE, EPOCHS = (5, 2, 1), 1.5, 2


def source_sizes(sized: DataFrame) -> DataFrame:
    """``source`` and ``source_size``, the words of all its documents."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def repeat_weights(spark: SparkSession, sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: the given ones in turn, to sources in the order of their names, null last."""
    ordered = sort_in_parts(spark, sources, [F.col("source").isNull(), "source"])
    numbered = running_sums(ordered.withColumn("all", F.lit(0)), "all", {"number": F.lit(1)})
    in_turn = F.array(*[F.lit(float(w)) for w in weights])[((F.col("number") - 1) % len(weights)).cast("int")]
    return numbered.select("source", "source_size", in_turn.alias("weight"))


def share_words(spark: SparkSession, sources: DataFrame, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Adds ``target``: how many of the ``share`` times all words to take from each source.

    A target is the source's weight times a level common to all, but at most ``epochs``
    times its size.  In the order in which a rising level fills the sources, the level follows
    from what the sources before can supply and what the others weigh.
    """
    limit = F.col("source_size") * float(epochs)
    fills = limit / F.col("weight")
    totals = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    ordered = sort_in_parts(spark, sources, [fills, "source"])
    sums = running_sums(ordered.withColumn("all", F.lit(0)), "all", {"supplied": limit, "weighed": F.col("weight")})
    level = (F.lit(float(totals.words or 0) * share) - (F.col("supplied") - limit)) / (
        F.lit(totals.weight) - (F.col("weighed") - F.col("weight")))
    found = sums.where(fills >= level).agg(F.min_by(level, "place").alias("level")).first().level
    target = limit if found is None else F.least(limit, F.col("weight") * found)
    return sources.withColumn("target", target)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and the hash that gives each document its place in random order."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit("mix"), "doc_id", "text").alias("key"))


def take_words(ordered: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken``, the words that the mix takes from each document.

    ``ordered`` has the documents of each source in random order, by ``place``.
    """
    words = F.round("target").cast("bigint")
    shares = targets.select(F.col("source").alias("of_source"), "source_size", "target",
                            F.expr("cast(round(target) AS bigint) div greatest(source_size, 1)").alias("copies"), words.alias("words"))
    summed = running_sums(ordered, "source", {"up_to": F.col("size")})
    rest = F.col("words") - F.col("copies") * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("up_to") - F.col("size"))))
    return summed.join(shares, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size") + cut).alias("taken"))


def mixed_texts(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` and ``text`` of every text in the mix; ``doc_id`` must tell documents apart.

    Where the budget ends within a document, the last copy has its first words, joined by blanks.
    """
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = docs.select("doc_id", "text").join(taken.where("taken > 0").select("doc_id", "size", "taken"), "doc_id")
    rows = rows.withColumn("copy", F.explode(copies))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    return rows.select("doc_id", "copy", F.when(left < F.col("size"), first_words).otherwise(F.col("text")).alias("text"))


def mix_documents(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                  share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """How many words of every document a mix of all sources takes; see ``take_words``."""
    ordered = sort_in_parts(spark, measure(docs), ["source", "key"], ["doc_id", "size"], ["doc_id", "source", "size"])
    weighed = repeat_weights(spark, source_sizes(ordered), weights)
    return take_words(ordered, share_words(spark, weighed, share, epochs))


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes all documents, sources weighing 5, 2 and 1 in turn, to one and a half times their words."""
    mixed = mix_documents(spark, read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
