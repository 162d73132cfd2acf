"""Mix the sources of a corpus to target weights, exact to the word.

Documents get a random but repeatable place in their source, a hash of id and
text scaled to [0, 1). Each source is cut into ranges of places; prefix sums
of the ranges' word counts show in which range the source's budget ends, and
only those ranges are sorted to find the document where it does. A budget
larger than the source takes the whole source once or more, then a part.

What each source takes is one small row, sent to all tasks unless there are very
many sources, so the decision for a document needs no shuffle of texts.

Defined results: a null text has size 0, a null source is a source of its own
(last in order), repeated rows share a place and split what is left at the
cut evenly, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.llm.words import WORD

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
RANGES = 4096
#: Up to so many sources their plan (some 100 bytes each) is sent to all tasks, so that no text is moved.
SENT_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A repeatable random number in [0, 1) for each document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 11) * F.lit(2.0 ** -53)


def source_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``weights`` in turn for the sources by code point, null last."""
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (at % len(weights) + 1).cast("int")))


def source_targets(totals: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The words to take from each source (``source, source_size, weight``), as column ``target``.

    Together the targets are ``share`` of all words. None is above
    ``max_epochs`` times its source; what a source can't take goes to the
    others by weight. With the sources in order of how soon they fill up, the
    level (words for each unit of weight) is the one at the first source that
    doesn't.
    """
    by_fill = Window.orderBy("fill", "source")
    so_far = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * F.lit(float(max_epochs))
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    level = (everything - F.coalesce(F.sum(most).over(so_far), F.lit(0.0))) / F.sum("weight").over(onwards)
    open_level = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "source", "level")))
    return (totals.withColumn("fill", most / F.col("weight")).withColumn("level", level)
            .withColumn("open", open_level.over(Window.partitionBy())["level"])
            .withColumn("target", F.least(most, F.coalesce(F.col("open") * F.col("weight"), most)))
            .drop("fill", "level", "open"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row for each source of ``sizes`` (``source, size, place``): what the mix takes.

    ``epochs`` whole passes, then all documents with a place below
    ``cut_place``, and ``cut_words`` words of each document exactly there.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(source_weights(totals, weights), share, max_epochs)
    words = F.round("target").cast("long")  # once, or whole passes and the rest may not add up to it
    targets = stored(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size"))
                           .otherwise(0).cast("long"))
        .withColumn("rest", words - F.col("epochs") * F.col("source_size")), "mix-targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranged = sizes.select("source", "size", "place", F.floor(F.col("place") * RANGES).alias("range"))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0))).alias("r")
              .join(targets.select("source", "rest").alias("t"), F.expr("r.source <=> t.source"))
              .where("before <= rest and rest < before + words").select("r.source", "range", "before", "rest").alias("r"))
    inside = (ranged.alias("d").join(ranges, F.expr("d.source <=> r.source and d.range = r.range"))
              .groupBy("d.source", "d.place", "r.rest", "r.before")
              .agg(F.sum("size").alias("words"), F.count("*").alias("copies")))
    by_place = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (inside.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(by_place), F.lit(0)))
            .where("before <= rest and rest < before + words")
            .select("source", F.col("place").alias("cut_place"),
                    F.expr("(rest - before) div copies").alias("cut_words")))
    plan = stored(targets.join(cuts, same(targets, cuts), "left").drop(cuts["source"])
                  .select("source", "source_size", "weight", "target", "epochs",
                          F.coalesce("cut_place", F.lit(0.0)).alias("cut_place"),
                          F.coalesce("cut_words", F.lit(0)).alias("cut_words")), "mix-plan")
    return F.broadcast(plan) if plan.count() <= SENT_SOURCES else plan


def part_taken() -> Column:
    """Words of a document in the last, partial pass over its source."""
    return (F.when(F.col("place") < F.col("cut_place"), F.col("size"))
            .when(F.col("place") == F.col("cut_place"), F.least("cut_words", "size")).otherwise(F.lit(0)))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: each document once for each pass that takes it, with its ``epoch`` from 1.

    The document at which a source's budget ends is cut after its last word
    within the budget. ``docs`` needs doc_id, text and source; other columns
    are kept, but for one named epoch. Documents without words are in whole
    passes only.
    """
    keep = [c for c in docs.columns if c.lower() != "epoch"]
    lower = {c.lower() for c in keep}
    mixed = next(n for n in (f"_mix{i}" for i in range(len(keep) + 1)) if n not in lower)
    sizes = stored(docs.select("source", word_count().alias("size"), place().alias("place")), "mix-sizes")
    plan = plan_mix(sizes, weights, share, max_epochs)
    take = F.struct(F.col("p.epochs"), F.col("p.cut_place"), F.col("p.cut_words"))
    d = (docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
         .select(*[F.col(f"d.`{c}`") for c in keep], take.alias(mixed)))
    at, cut = place(), F.col(mixed)["cut_place"]
    part = (F.when((at < cut) & (word_count() > 0), F.lit(1))
            .when((at == cut) & (F.col(mixed)["cut_words"] > 0), F.lit(1)).otherwise(F.lit(0)))
    rows = d.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col(mixed)["epochs"] + part))).where("epoch > 0")
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    ends_here = (F.col("epoch") > F.col(mixed)["epochs"]) & (at == cut)
    text = F.when(ends_here, F.array_join(F.slice(pieces, F.lit(1), F.col(mixed)["cut_words"].cast("int")), "")
                  ).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in keep], "epoch")


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes.

    Sources weigh 5, 2, 1 in turn and share 150 % of all words; none is taken
    more than twice.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), place().alias("place")), "mix-sizes")
    plan = plan_mix(sizes)
    return (sizes.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
            .select("doc_id", "d.source", "size", "source_size", "weight", "target",
                    (F.col("epochs") * F.col("size") + part_taken()).alias("taken")))
