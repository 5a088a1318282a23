"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions alone.

A document of a source is due ``target / source size`` copies, which is a whole number and a fraction.  The
fractions are rounded by pairs: a random transfer of words between two documents, which keeps their sum
and each one's expected share, goes on until one of them is due all or nothing.  The other meets the next one.
Tasks do this in small groups, and the one fraction that each group leaves goes up a tree of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shardfit.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 32
REPEATS = 10_000  # equal rows that are written out at once
CORRECTIONS = 3  # documents of each size class by which a source's last difference may be settled


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times all words.
    No target exceeds ``most`` times its source; what is over goes to the others by weight.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    table = table.withColumns({"weight": weight.cast("double"), "most": F.col("source_size") * F.lit(float(most))})
    table = table.checkpoint()
    budget = (table.agg(F.sum("source_size")).first()[0] or 0) * min(share, most)
    capped, level = -1, 0.0
    while True:  # each pass fixes the sources that the level of the last one put over their most
        full = F.col("most") <= F.col("weight") * level
        n, held, open_weight = table.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not open_weight:
            break
        capped, level = n, (budget - (held or 0)) / open_weight
    return table.select("source", "source_size", "rows",
                        F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _meet(state: Column, x: Column) -> Column:
    """One pairing: the carried document ``a`` and ``x`` exchange words until one is due all or nothing."""
    a = state["carry"]
    give = F.least(a["size"] * a["due"], x["size"] * (1 - x["due"]))
    take = F.least(a["size"] * (1 - a["due"]), x["size"] * x["due"])
    gives = x["u"] * (give + take) < take
    a_ends = F.when(gives, a["size"] * a["due"] <= x["size"] * (1 - x["due"])).otherwise(
        a["size"] * (1 - a["due"]) <= x["size"] * x["due"])
    moved = F.when(gives, give).otherwise(-take)

    def unit(of: Column, due: Column) -> Column:
        return F.struct(of["u"].alias("u"), of["row"].alias("row"), of["doc_id"].alias("doc_id"),
                        of["size"].alias("size"), due.alias("due"))

    ended = F.when(a_ends, unit(a, F.when(gives, 0.0).otherwise(1.0))).otherwise(
        unit(x, F.when(gives, 1.0).otherwise(0.0)))
    carry = F.when(a_ends, unit(x, x["due"] + moved / x["size"])).otherwise(unit(a, a["due"] - moved / a["size"]))
    return F.struct(carry.alias("carry"), F.concat(state["ended"], F.array(ended)).alias("ended"))


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """Makes every ``due`` 0 or 1; takes ``source``, ``rows`` and the columns of a unit."""
    draw = lambda level: (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), "row", "doc_id"), 11)
                          / F.lit(float(1 << 53)))
    left = units.agg(F.max("rows")).first()[0] or 0
    done, level = [], 0
    while True:
        nodes = F.greatest(F.ceil(F.col("rows") / F.lit(float(GROUP) ** (level + 1))), F.lit(1))
        node = F.pmod(F.xxhash64(F.lit(seed), F.lit(-1 - level), "row", "doc_id"), nodes)
        groups = units.withColumns({"node": node, "u": draw(level)}).groupBy("source", "rows", "node").agg(
            F.array_sort(F.collect_list(F.struct("u", "row", "doc_id", "size", "due"))).alias("all"))
        start = F.struct(F.col("all")[0].alias("carry"), F.slice("all", 1, 0).alias("ended"))
        folded = groups.select("source", "rows", F.aggregate(F.slice("all", 2, F.size("all")), start, _meet).alias("s"))
        folded = folded.checkpoint()
        done.append(folded.select("source", F.explode("s.ended").alias("d")))
        if left <= GROUP:
            break
        units = folded.select("source", "rows", "s.carry.row", "s.carry.doc_id", "s.carry.size", "s.carry.due")
        left, level = -(-left // GROUP), level + 1
    out = folded.select("source", F.col("s.carry").alias("d"))
    for d in done:
        out = out.unionByName(d)
    return out.select("source", "d.row", "d.doc_id", "d.size", F.round("d.due").alias("up"))


def _join_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    return rows.join(table.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _settled(rounded: DataFrame, wanted: DataFrame) -> DataFrame:
    """Changes a few documents of a source by one copy where this brings its words nearer to the target.

    The last fraction of a source may belong to its longest document, so rounding it can miss by half of that.
    """
    got = rounded.groupBy("source").agg(F.sum(F.col("up") * F.col("size")).alias("got"))
    meant = wanted.groupBy("source").agg(F.sum(F.col("due") * F.col("size")).alias("meant"))
    over = _join_source(got, meant).select("source", (F.col("got") - F.col("meant")).alias("over"))
    size_class = F.floor(F.log2("size"))
    picks = rounded.groupBy("source", "up", size_class.alias("class"), F.pmod("row", F.lit(CORRECTIONS)).alias("k")).agg(
        F.max(F.struct("size", "row", "doc_id")).alias("c"))
    picks = _join_source(picks, over).where((F.col("up") == 1) == (F.col("over") > 0))
    lists = picks.groupBy("source", F.abs("over").alias("gap")).agg(
        F.sort_array(F.collect_list("c"), asc=False).alias("cs"))
    start = F.struct(F.col("gap").alias("gap"), F.slice("cs", 1, 0).alias("used"))
    fits = lambda s, c: F.abs(s["gap"] - c["size"]) < s["gap"]
    chosen = F.aggregate("cs", start, lambda s, c: F.struct(
        F.when(fits(s, c), s["gap"] - c["size"]).otherwise(s["gap"]).alias("gap"),
        F.when(fits(s, c), F.concat(s["used"], F.array(c))).otherwise(s["used"]).alias("used")))
    flips = lists.select(F.explode(chosen["used"]).alias("c")).select("c.row", F.lit(True).alias("flip")).distinct()
    return rounded.join(flips, "row", "left").withColumn(
        "up", F.when(F.col("flip"), 1 - F.col("up")).otherwise(F.col("up"))).drop("flip")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    Takes ``doc_id``, ``source`` and ``text``; a document's size is its number of words, 0 for null.  See
    ``source_targets`` for the targets.  Returns a row per document: ``row`` (a hash of all its columns, which only
    repeated rows share), ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (size times copies).  ``copies`` is the source's target over its size, rounded up or down, so never above ``most``
    rounded up.  Documents without words get the copies due rounded down.  Rows that repeat are rounded as one, with the copies
    that all of them are due, and share these evenly.  The result depends only on rows and seed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(row_hash(docs).alias("row"), "doc_id", "source", size.alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most)
    part = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = sizes.groupBy("row", "doc_id", "source", "size").agg(F.count("*").alias("times"))
    due = F.when(F.col("size") > 0, F.col("times") * part).otherwise(F.col("times") * F.floor(part))
    wanted = _join_source(same, targets).withColumn("all_due", due).withColumns(
        {"whole": F.floor("all_due").cast("long"), "due": F.col("all_due") - F.floor("all_due")}).drop("all_due").checkpoint()
    rounded = wanted.where("due > 0")
    ups = _settled(_rounded(rounded, seed), rounded).select("row", F.col("up").cast("long").alias("up"))
    out = wanted.join(ups, "row", "left").withColumn("total", F.col("whole") + F.coalesce("up", F.lit(0)))
    columns = ["row", "doc_id", "source", "size", "source_size", "target"]
    # A row that repeats very often is dealt to several tasks.
    runs = F.explode(F.sequence(F.lit(0), F.floor((F.col("times") - 1) / REPEATS))).alias("run")
    again = out.where("times > 1").select("*", runs).repartition("row", "run").withColumn("k", F.explode(F.sequence(
        F.col("run") * REPEATS, F.least((F.col("run") + 1) * REPEATS, "times") - 1)))
    share = F.floor(F.col("total") / F.col("times")) + (F.col("k") < F.col("total") % F.col("times")).cast("long")
    shared = out.where("times = 1").select(*columns, F.col("total").alias("copies")).unionByName(again.select(*columns, share.alias("copies")))
    return shared.withColumn("taken", F.col("size") * F.col("copies"))


def row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*[docs[c] for c in sorted(docs.columns)])


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as ``mix`` takes them, with their own columns.  Rows that repeat share their copies."""
    key, times = "__row", "__copies"
    copies = mix.groupBy(F.col("row").alias(key)).agg(F.sum("copies").alias(times), F.count("*").alias("__rows"))
    copies = copies.where(F.col(times) > 0).checkpoint()
    once = rows = docs.withColumn(key, row_hash(docs)).join(copies, key)
    if not copies.where(F.col("__rows") > 1).isEmpty():
        once = rows.where(F.col("__rows") == 1).unionByName(rows.where(F.col("__rows") > 1).dropDuplicates([key]))
    return once.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(docs.columns)
