"""Interleave sources so that every stretch of the result has their target weights.

Each source's documents are cut into pieces of a third of a block, and a piece takes one slot
of the mix. The mix is scheduled in stretches of slots, each on its own:

* A source's share of a stretch follows from its weight. The two lightest sources are
  merged in proportion to their weights, as near as whole numbers allow; the merged row then
  counts as one source, until one row is left. A row that holds a source two merges later
  weighs at least twice as much as the source, so the roundings on the way up add to less than
  two pieces, however long the mix.
* A source with n pieces in a stretch of L slots may place its piece j from slot j * L / n on (its
  release time) and before slot (j + 1) * L / n (its deadline, rounded up). Each slot goes to the released
  piece with the earliest deadline. That meets all deadlines, so within a stretch a source is
  never a whole piece away from its share.

Together this is less than three pieces: every source stays within one block of its weight.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packrat.session import stored

BLOCK_CHARS = 100_000
# Weights are whole numbers of this sum: off by less than a piece in 2 ** 40 slots.
_WEIGHT_SUM = 1 << 40
_PIECES = 3
# Slots that are scheduled together.
STRETCH = 256
# Documents of a source are summed up in this many parts, and then within each.
_SUM_PARTS = 1_024


def merge_steps(weights: list[float]) -> list[list[dict[str, int]]]:
    """For each weight the merges from its source up to the whole mix.

    Item ``n`` of a row of weight ``own`` becomes item ``(n * both + shift) // own``
    of the merged row of weight ``both``.
    """
    total = sum(weights)
    heap = [(max(1, round(w / total * _WEIGHT_SUM)), i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    above: dict[int, tuple[dict[str, int], int]] = {}
    for merged in range(len(weights), 2 * len(weights) - 1):
        (a, first), (b, second) = heapq.heappop(heap), heapq.heappop(heap)
        above[first] = {"own": a, "both": a + b, "shift": (a + b) // 2}, merged
        above[second] = {"own": b, "both": a + b, "shift": (a + b - 1) // 2}, merged
        heapq.heappush(heap, (a + b, merged))
    found = []
    for row in range(len(weights)):
        steps = []
        while row in above:
            step, row = above[row]
            steps.append(step)
        found.append(steps)
    return found


def source_steps(spark: SparkSession, weights: dict[str | None, float]) -> DataFrame:
    """``source, source_no, steps`` for every source, with the steps of ``merge_steps``."""
    step = pa.struct([("own", pa.int64()), ("both", pa.int64()), ("shift", pa.int64())])
    return spark.createDataFrame(pa.table({
        "source": pa.array([None if name is None else str(name) for name in weights], pa.string()),
        "source_no": pa.array(range(len(weights)), pa.int32()),
        "steps": pa.array(merge_steps([*weights.values()]), pa.list_(step))}))


def shared_slot(piece: Column, steps: Column) -> Column:
    """The slot at which a source's share of the mix reaches the piece with this running number."""
    wide = "decimal(19,0)"
    return F.aggregate(steps, piece.cast("bigint"), lambda n, step: F.call_function(
        "div", n.cast(wide) * step["both"].cast("decimal(18,0)") + step["shift"].cast(wide), step["own"].cast(wide)))


def pieces_before(slot: Column, steps: Column) -> Column:
    """How many of a source's pieces have a ``shared_slot`` before this one."""
    wide = "decimal(19,0)"
    return F.aggregate(F.reverse(steps), slot.cast("bigint"), lambda n, step: F.call_function(
        "div", n.cast(wide) * step["own"].cast("decimal(18,0)") + (step["both"] - step["shift"] - 1).cast(wide),
        step["both"].cast(wide)))


def earliest_deadline_first(shares: Column, slots: int) -> Column:
    """The piece in each of ``slots`` slots, as ``source_no, piece``, or null where no piece may be placed yet.

    ``shares`` is an array with ``source_no``, the running number ``first`` of the source's first piece and its
    number ``n`` of pieces. Only the next piece of each source waits at any time, so a slot costs one look at each source.
    """
    def place(state: Column, slot: Column) -> Column:
        def waiting(share: Column, i: Column) -> Column:
            done = F.get(state["done"], i)
            release = F.call_function("div", done * slots, share["n"])
            return F.when((done < share["n"]) & (release <= slot), F.struct(
                F.ceil((done + 1) * slots / share["n"]).alias("deadline"), share["source_no"].alias("source_no"),
                (share["first"] + done).alias("piece"), i.alias("i")))

        # The array of one element gives the chosen piece a name, so that it is looked for once.
        return F.transform(F.array(F.array_min(F.transform(shares, waiting))), lambda chosen: F.struct(
            F.transform(state["done"], lambda done, i: F.when(i == chosen["i"], done + 1).otherwise(done)).alias("done"),
            F.concat(state["placed"], F.array(F.when(chosen.isNotNull(), F.struct(
                chosen["source_no"].alias("source_no"), chosen["piece"].alias("piece"))))).alias("placed")))[0]

    start = F.struct(F.transform(shares, lambda share: F.lit(0).cast("bigint")).alias("done"),
                     F.array().cast("array<struct<source_no: int, piece: bigint>>").alias("placed"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(slots - 1)), start, place, lambda state: state["placed"])


def schedule(pieces: DataFrame, sources: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``source_no, piece, slot`` for all stretches in which the ``source_no, piece`` rows lie, by ``source_steps``."""
    start = F.col("stretch") * stretch
    steps = F.broadcast(sources.select("source_no", "steps"))
    used = (pieces.select("source_no", "piece").distinct().join(steps, "source_no")
            .select("source_no", F.floor(shared_slot(F.col("piece"), F.col("steps")) / stretch).alias("stretch")).distinct())
    counted = (used.join(steps, "source_no")
               .select("stretch", "source_no", pieces_before(start, F.col("steps")).alias("first"),
                       pieces_before(start + stretch, F.col("steps")).alias("end")))
    # A stretch has at most as many sources as slots.
    shares = counted.groupBy("stretch").agg(
        F.collect_list(F.struct("source_no", "first", (F.col("end") - F.col("first")).alias("n"))).alias("shares"))
    return (shares.select("stretch", F.posexplode(earliest_deadline_first(F.col("shares"), stretch)).alias("at", "placed"))
            .where("placed is not null")
            .select("placed.source_no", "placed.piece", (start + F.col("at")).alias("slot")))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temper: float = 0.7,
                block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """All rows with ``mix``, a struct that orders them: ``slot``, then ``offset`` in the source.

    ``weights`` maps each source to its share of the characters; by default a
    source weighs its number of characters to the power ``temper``, which lifts
    small sources. Within a source, documents follow each other in an order
    drawn from their id. A source that has run out leaves its slots empty, so
    the others keep their weights among each other, and no row is dropped or
    repeated. Documents longer than a third of a block take up several slots. Rows
    without a source form one of their own; every source needs a weight. A column
    named ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    spark = docs.sparkSession
    size = F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("bigint") + 1
    if weights is None:
        found = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("n")).collect()
        weights = {r["source"]: float(r["n"]) ** temper
                   for r in sorted(found, key=lambda r: (r["source"] is None, r["source"]))}
    if not weights:
        return docs.withColumn("mix", F.lit(None).cast("struct<slot: bigint, offset: bigint>"))
    sources = source_steps(spark, weights)
    named = docs.join(F.broadcast(sources.select(F.col("source").alias("_mix_name"), F.col("source_no").alias("_mix_no"))),
                      F.col(source_col).cast("string").eqNullSafe(F.col("_mix_name")), "left")
    order = F.xxhash64(F.lit(7), id_col)
    rows = named.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.coalesce("_mix_no", F.raise_error(F.lit("a source has no weight")).cast("int")).alias("_mix_source"),
        F.pmod(F.shiftrightunsigned(order, 32), F.lit(_SUM_PARTS)).alias("_mix_part"),
        order.alias("_mix_order"), size.alias("_mix_size"))
    # Characters before each part of a source: at most _SUM_PARTS rows a source, whatever the input's size.
    ahead = (rows.groupBy("_mix_source", "_mix_part").agg(F.sum("_mix_size").alias("n"))
             .select("_mix_source", "_mix_part", (F.sum("n").over(
                 Window.partitionBy("_mix_source").orderBy("_mix_part")) - F.col("n")).alias("_mix_ahead")))
    within = (Window.partitionBy("_mix_source", "_mix_part").orderBy("_mix_order", id_col, "_mix_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("_mix_before", F.coalesce(F.sum("_mix_size").over(within), F.lit(0)))
              .join(F.broadcast(ahead), ["_mix_source", "_mix_part"])
              .withColumn("_mix_offset", F.col("_mix_before") + F.col("_mix_ahead"))
              .withColumn("_mix_piece", F.floor(F.col("_mix_offset") * _PIECES / block_chars)))
    # Stored, the schedule has a known size: as long as it is small, the documents meet it without a shuffle.
    slots = stored(schedule(placed.select(F.col("_mix_source").alias("source_no"), F.col("_mix_piece").alias("piece")),
                            sources), "schedule")
    return (placed.join(slots.select(F.col("source_no").alias("_mix_source"), F.col("piece").alias("_mix_piece"),
                                     F.col("slot").alias("_mix_slot")), ["_mix_source", "_mix_piece"])
            .select(*(F.col(f"`{c}`") for c in docs.columns),
                    F.struct(F.col("_mix_slot").alias("slot"), F.col("_mix_offset").alias("offset")).alias("mix")))
