"""Mix document sources to target weights, spread evenly over output shards.

How many words each source gives is set by its weight, but no source is repeated more often
than a limit.  A source's documents are put in a random order by a hash and cut into blocks
of about equal size.  It gives its blocks in that order, all of them once per repetition and
a first part in the last one.

Which shard gets how many blocks of each source is decided by a splitting tree: the quotas
of all shards are split between the left and the right half of the shards by a multivariate
hypergeometric draw, and each half is split again, down to single shards.  So every shard is
a random sample of the whole mix, of an exact size, without any shard or source being
gathered in one place.  A shard then takes its own run of each source's blocks and orders
its documents at random.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.words import WORD

# Blocks that the whole corpus is cut into for each output shard.
BLOCKS_PER_SHARD = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most: int = 3) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of sources (``source``, ``source_size``).

    Sources in the order of their code points, NULL last, take the weights in turn.  The
    targets add up to the size of all sources.  None is above ``most`` times the size of
    its source; what a source cannot give is shared by the others by weight.
    """
    # One row per source, so the single partition of these windows stays small.
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Sources reach their limit in the order of limit by weight.  The level (words per
    # weight) that the sources below their limit share is the largest one found when those
    # before each source are taken to be at their limit.
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return weighted.withColumn("level", level).withColumn(
        "target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))
    ).drop("level")


def _uniform(*seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / F.lit(float(1 << 53))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hypergeometric(population: Column, marked: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` items, drawn from ``population``, are among its ``marked`` ones.

    ``uniform`` (0 to 1) picks the answer by inverting the distribution function.  The
    probabilities follow from each other, starting at the most likely answer.  Answers more
    than ten standard deviations away are left out; double precision cannot tell their
    probability from zero.
    """
    n, k, d = population.cast("double"), marked.cast("double"), draws.cast("double")
    share = k / F.greatest(n, F.lit(1.0))
    given = F.struct(n.alias("n"), k.alias("k"), d.alias("d"),
                     F.greatest(F.lit(0.0), d + k - n).alias("low"), F.least(d, k).alias("high"),
                     F.floor((d + 1) * (k + 1) / (n + 2)).cast("double").alias("mode"),
                     F.ceil(10 * F.sqrt(d * share * (1 - share)) + 10).alias("reach"))

    def answer(g: Column) -> Column:
        n, k, d = g["n"], g["k"], g["d"]

        def walk(upwards: bool, below: Column) -> Column:
            """Probability of one side, and how many answers there add up to less than ``below``."""
            def step(state: Column, i: Column) -> Column:
                x = g["mode"] + i if upwards else g["mode"] - i
                ratio = ((k - x + 1) * (d - x + 1) / (x * (n - k - d + x)) if upwards else
                         (x + 1) * (n - k - d + x + 1) / ((k - x) * (d - x)))
                return _let(state["chance"] * ratio, lambda chance: F.struct(
                    chance.alias("chance"), (state["total"] + chance).alias("total"),
                    (state["under"] + F.when(state["total"] + chance < below, 1).otherwise(0))
                    .alias("under")))

            room = g["high"] - g["mode"] if upwards else g["mode"] - g["low"]
            count = F.least(room, g["reach"]).cast("int")
            first = F.lit(1.0 if upwards else 0.0)
            return F.aggregate(
                F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")),
                F.struct(F.lit(1.0).alias("chance"), first.alias("total"),
                         F.when(first < below, 1).otherwise(0).alias("under")), step)

        def invert(sides: Column) -> Column:
            at = uniform * (sides["up"] + sides["down"])
            return _let(at, lambda at: F.when(
                at <= sides["up"], F.least(g["high"], g["mode"] + walk(True, at)["under"])).otherwise(
                F.greatest(g["low"], g["mode"] - walk(False, at - sides["up"])["under"])))

        nothing = F.lit(0.0)
        return _let(F.struct(walk(True, nothing)["total"].alias("up"),
                             walk(False, nothing)["total"].alias("down")), invert)

    return _let(given, answer).cast("bigint")


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal the quotas of all sources out to ``shards``: columns ``source_no, shard, blocks``.

    ``quotas`` has one row per source: ``source_no`` (0, 1, ...) and ``blocks``.  Each source
    gives exactly its quota, and the shards' totals differ by one block or so.
    """
    def split(counts: Column, left: Column, key: list[Column]) -> Column:
        """The left half's part of each count, one source after the other."""
        def step(state: Column, source: Column) -> Column:
            taken = hypergeometric(state["population"], source["blocks"], state["draws"],
                                   _uniform(F.lit(seed), source["source_no"], *key))
            return F.struct((state["population"] - source["blocks"]).alias("population"),
                            (state["draws"] - taken).alias("draws"),
                            F.array_append(state["taken"], taken).alias("taken"))

        total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda s, c: s + c["blocks"])
        start = F.struct(total.alias("population"), F.floor(total * left).cast("bigint").alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))
        return F.aggregate(counts, start, step)["taken"]

    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("counts")
                       ).select(F.lit(0).alias("first"), F.lit(shards).alias("size"), "counts")
    for _ in range((shards - 1).bit_length()):
        half = F.expr("size div 2")
        nodes = nodes.withColumn("taken", F.when(F.col("size") > 1, split(
            F.col("counts"), half / F.col("size"), [F.col("first"), F.col("size")])))
        left = F.zip_with("counts", "taken", lambda c, t: F.struct(
            c["source_no"].alias("source_no"), t.alias("blocks")))
        right = F.zip_with("counts", "taken", lambda c, t: F.struct(
            c["source_no"].alias("source_no"), (c["blocks"] - t).alias("blocks")))

        def node(first: Column, size: Column, counts: Column) -> Column:
            return F.struct(first.alias("first"), size.alias("size"), counts.alias("counts"))

        children = F.when(F.col("size") > 1, F.array(
            node(F.col("first"), half.cast("int"), left),
            node((F.col("first") + half).cast("int"), (F.col("size") - half).cast("int"), right))
        ).otherwise(F.array(node(F.col("first"), F.col("size"), F.col("counts"))))
        nodes = nodes.select(F.explode(children).alias("node")).select("node.*")
    return nodes.select(F.col("first").alias("shard"), F.explode("counts").alias("c")).select(
        "c.source_no", "shard", "c.blocks")


def _block(order: Column, blocks: Column) -> Column:
    """The block, from 0 to ``blocks`` - 1, of a document with this random order."""
    return F.shiftright(F.shiftright(order, 31) * blocks, 31)


def _last_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's last, partial repetition ends.

    Columns: end_source, end_order (the last document's), end_words (how many words of it
    belong to the mix) and end_block.  The block comes from one sum per block, and only its
    own rows are put in order, so a large source is never sorted in one task.
    """
    placed = sized.join(targets.where("rest > 0"), sized["source"].eqNullSafe(targets["source"])
                        ).select(targets["source"], "order", "size", "rest",
                                 _block(F.col("order"), F.col("n_blocks")).alias("block"))

    def running(column: str) -> Column:
        rows = Window.partitionBy("source").orderBy(column)
        return F.sum("words").over(rows.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")

    reached = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))
    last = stored(placed.groupBy("source", "block", "rest").agg(F.sum("size").alias("words"))
                  .withColumn("before", running("block")).where(reached)
                  .select(F.col("source").alias("end_source"), F.col("block").alias("end_block"),
                          F.col("before").alias("block_before")), "last-blocks")
    rows = placed.join(last, F.col("source").eqNullSafe(F.col("end_source"))
                       & (F.col("block") == F.col("end_block")))
    # Rows with the same order are copies of one document id and are cut alike.
    return (rows.groupBy("source", "end_block", "block_before", "rest", "order")
            .agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
            .withColumn("before", F.col("block_before") + running("order")).where(reached)
            .select(F.col("source").alias("end_source"), F.col("order").alias("end_order"),
                    F.ceil((F.col("rest") - F.col("before")) / F.col("copies")).alias("end_words"),
                    "end_block"))


def _plan(sized: DataFrame, weights: tuple[float, ...], most: int, shards: int,
          seed: int) -> DataFrame:
    """One row per source: its target, its last document, and the shard of each block."""
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    total = F.sum("source_size").over(Window.partitionBy())
    targets = source_targets(sizes, weights, most).select(
        "source", "source_size", "target",
        (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).alias("source_no"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") * (shards * BLOCKS_PER_SHARD)
                                    / F.greatest(total, F.lit(1)))).cast("bigint").alias("n_blocks"),
        F.greatest("source_size", F.lit(1)).alias("whole"),
        F.round("target").cast("bigint").alias("words"))
    targets = stored(targets.withColumn("repeats", F.expr("words div whole"))
                     .withColumn("rest", F.expr("words % whole")), "source-targets")
    ends = _last_documents(sized, targets)
    planned = stored(targets.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left")
                     .drop("end_source", "whole", "words", "rest"), "source-ends")

    quota = F.col("repeats") * F.col("n_blocks") + F.coalesce(F.col("end_block") + 1, F.lit(0))
    dealt = split_quotas(planned.select("source_no", quota.alias("blocks")), shards, seed)
    runs = dealt.groupBy("source_no").agg(F.sort_array(F.collect_list(
        F.struct("shard", "blocks"))).alias("runs"))
    block_shards = F.flatten(F.transform("runs", lambda r: F.array_repeat(
        r["shard"], r["blocks"].cast("int"))))
    return stored(planned.join(runs, "source_no").select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("repeats").alias("_repeats"), F.col("n_blocks").alias("_blocks"), F.col("end_order").alias("_end_order"),
        F.col("end_words").alias("_end_words"), block_shards.alias("_block_shards")), "mixing-plan")


PLAN_COLUMNS = ("size", "source_size", "target", "draws")


def plan_mix(docs: DataFrame, size: Column, id_column: str = "doc_id",
             source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
             shards: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds size, source_size (words of its source), target (words the mix wants from its
    source) and draws, an array with one entry for each time that the mix takes the
    document: ``repeat``, ``words`` (fewer than size only for the last document of a
    source) and ``shard``.  Existing columns with these names are replaced.

    ``size`` counts a document's words.  The order within a source depends on the document
    id and ``seed`` only, so a rerun takes the same words.  NULL is a source of its own.
    ``shards`` is by default the session's number of shuffle partitions.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 2)
    sized = stored(docs.select(F.col(source_column).cast("string").alias("source"),
                               order.alias("order"), size.alias("size")), "document-sizes")
    plan = _plan(sized, weights, most, shards, seed)

    words, order_of = F.col("_size"), F.col("_order")
    at_end = (F.when(order_of < F.col("_end_order"), words)
              .when(order_of == F.col("_end_order"), F.least(words, "_end_words")).otherwise(0))
    block = _block(order_of, F.col("_blocks"))
    draws = F.filter(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_repeats")), lambda r: F.struct(
        r.alias("repeat"), F.when(r < F.col("_repeats"), words).otherwise(at_end).alias("words"),
        F.get("_block_shards", (r * F.col("_blocks") + block).cast("int")).alias("shard"))),
        lambda d: d["words"] > 0)
    own = [c for c in docs.columns if c not in PLAN_COLUMNS]
    matched = docs.select(*own, F.col(source_column).cast("string").alias("_of"), size.alias("_size"), order.alias("_order")).join(
        plan, F.col("_of").eqNullSafe(F.col("_source")))
    return matched.select(*own, words.alias("size"), F.col("_source_size").alias("source_size"),
                          F.col("_target").alias("target"), draws.alias("draws"))


def mixed_documents(planned: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    seed: int = 0, shards: int | None = None) -> DataFrame:
    """The mix itself: each drawn document once per draw, shuffled within its shard.

    Takes the result of :func:`plan_mix` and returns its columns, with ``draw`` (one draw) in
    place of ``draws``.  The last document of a source may be cut after the words that the mix
    takes.  Each shard is one partition, so writing the result gives one file for each.
    ``shards`` is the number given to :func:`plan_mix`.
    """
    shards = shards or int(planned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [F.col(c) if c != text_column else None for c in planned.columns if c not in ("draws", "draw")]
    drawn = planned.select("*", F.explode("draws").alias("_draw"))
    # Words with the white space before them, so that the first ones make up the text's head.
    spaced = F.regexp_extract_all(text_column, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    head = F.array_join(F.slice(spaced, 1, F.col("_draw.words").cast("int")), "")
    text = F.when(F.col("_draw.words") < F.col("size"), head).otherwise(F.col(text_column)).alias(text_column)
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("_draw.repeat")).alias("_place")
    columns = [text if c is None else c for c in own]
    return (drawn.select(*columns, F.col("_draw").alias("draw"), place)
            .repartitionById(shards, F.col("draw.shard")).sortWithinPartitions("_place").drop("_place"))
