"""Operators over change notifications (``file_events``): de-duplication, delivery
delays, and the landing listing rebuilt by replaying CREATE/CLOSE/RENAME/DELETE.

Replay semantics, applied in ``event_id`` order after redelivered copies are
removed: CREATE makes a path exist with unknown length (replacing any file
there); CLOSE sets an existing path's length; RENAME moves an existing path,
with its length, to ``dst_path`` (replacing any file there); DELETE removes a
path. Events on a path that does not exist change nothing, except CREATE.

Distributed form. Every event becomes "touches" of the paths it affects: a
RENAME removes its source and, if the source existed at that moment, sets its
destination. Whether a rename is effective depends only on earlier touches of
its source path, so the effective renames are found by iterating an as-of
lookup over the (few) rename-source paths until nothing changes; the number
of rounds is the longest chain of renames feeding renames, usually one. The
final state of every path is then an ordinary aggregate: the newest
set/remove touch and the newest CLOSE, combined map-side, so a busy path
never sits on one task; the as-of lookup is a segmented scan over event-id
chunks for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packrat.functions import COPYING_SUFFIX, is_visible, landing_dir

EVENT_COLUMNS = ["event_id", "op", "path", "dst_path", "length", "event_time", "received_at"]
MICROS_PER_HOUR = 3_600_000_000


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy received first (a map-side combined ``min_by``)."""
    rest = [c for c in EVENT_COLUMNS if c != "event_id"]
    return (events.groupBy("event_id")
            .agg(F.min_by(F.struct(*rest), "received_at").alias("e"))
            .select("event_id", *[F.col(f"e.{c}").alias(c) for c in rest]))


DEDUPE_EVENTS_SQL = """
SELECT event_id, op, path, dst_path, length, event_time, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM file_events
) WHERE rn = 1
"""


def delivery_delay_report(events: DataFrame) -> DataFrame:
    """Per landing folder: events, redelivered events, events over an hour late, largest delay."""
    per_event = (events.groupBy("event_id")
                 .agg(F.min_by(F.struct("path", "event_time", "received_at"), "received_at").alias("e"),
                      F.count(F.lit(1)).alias("copies")))
    delay = F.unix_micros("e.received_at") - F.unix_micros("e.event_time")
    return (per_event.select(landing_dir("e.path").alias("dir"), "copies", delay.alias("delay"))
            .groupBy("dir")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("copies") > 1).alias("n_redelivered"),
                 F.count_if(F.col("delay") > MICROS_PER_HOUR).alias("n_late"),
                 (F.max("delay") / F.lit(1_000_000.0)).alias("max_delay_seconds")))


DELIVERY_DELAY_REPORT_SQL = """
WITH c AS (
  SELECT event_id, path, event_time, received_at,
         row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM file_events
), e AS (
  SELECT regexp_extract(path, '/landing/([^/]+)', 1) AS dir, copies,
         epoch_us(received_at) - epoch_us(event_time) AS delay
  FROM c WHERE rn = 1
)
SELECT nullif(dir, '') AS dir, count(*) AS n_events, count(*) FILTER (WHERE copies > 1) AS n_redelivered,
       count(*) FILTER (WHERE delay > 3600000000) AS n_late, max(delay) / 1000000.0 AS max_delay_seconds
FROM e GROUP BY 1
"""


def _touches(events: DataFrame) -> DataFrame:
    """Per-path effects of each event: ``path, event_id, sub, kind, len, event_time, src, rename``."""
    ev = events.where(F.col("op").isin("CREATE", "CLOSE", "RENAME", "DELETE"))
    kind = (F.when(F.col("op") == "CREATE", F.lit("set"))
            .when(F.col("op") == "CLOSE", F.lit("close"))
            .otherwise(F.lit("remove")))
    own = ev.select("path", "event_id", F.lit(0).alias("sub"), kind.alias("kind"),
                    F.when(F.col("op") == "CLOSE", F.col("length")).alias("len"), "event_time",
                    F.lit(None).cast("string").alias("src"), (F.col("op") == "RENAME").alias("rename"))
    moved_in = (ev.where((F.col("op") == "RENAME") & F.col("dst_path").isNotNull())
                .select(F.col("dst_path").alias("path"), "event_id", F.lit(1).alias("sub"), F.lit("in").alias("kind"),
                        F.lit(None).cast("bigint").alias("len"), "event_time", F.col("path").alias("src"),
                        F.lit(False).alias("rename")))
    return own.unionByName(moved_in)


_EFFECTIVE_SCHEMA = "event_id bigint, in_len bigint"


# Event ids per chunk of the segmented scan: a path's touches are summarized per
# chunk, so no window ever holds more than this many events of one path.
SCAN_CHUNK = 1 << 16


def _state_before(rows: DataFrame) -> DataFrame:
    """For each touch, the path's newest set/in/remove and newest CLOSE before it.

    A segmented scan: touches are summarized per (path, event-id chunk); a
    window over each path's chunk summaries gives what came before each
    chunk, and a window inside the chunk adds what came before the touch.
    A path holding a large share of all events is spread over many chunks.
    """
    sr_of = F.when(F.col("kind").isin("set", "in", "remove"), F.struct("event_id", "sub", "kind", "len"))
    cl_of = F.when(F.col("kind") == "close", F.struct("event_id", "sub", "len"))
    chunked = rows.withColumn("_chunk", F.floor(F.col("event_id") / F.lit(SCAN_CHUNK)))
    summary = (chunked.groupBy("path", "_chunk")
               .agg(F.max(sr_of).alias("_c_sr"), F.max(cl_of).alias("_c_cl")))
    earlier_chunks = (Window.partitionBy("path").orderBy("_chunk")
                      .rowsBetween(Window.unboundedPreceding, -1))
    prefix = summary.select("path", "_chunk",
                            F.max("_c_sr").over(earlier_chunks).alias("_p_sr"),
                            F.max("_c_cl").over(earlier_chunks).alias("_p_cl"))
    earlier_in_chunk = (Window.partitionBy("path", "_chunk").orderBy("event_id", "sub")
                        .rowsBetween(Window.unboundedPreceding, -1))
    return (chunked.join(prefix, ["path", "_chunk"])
            .select("*", F.greatest(F.max(sr_of).over(earlier_in_chunk), F.col("_p_sr")).alias("sr"),
                    F.greatest(F.max(cl_of).over(earlier_in_chunk), F.col("_p_cl")).alias("cl"))
            .drop("_chunk", "_p_sr", "_p_cl"))


def _rename_outcomes(on_sources: DataFrame, effective: DataFrame) -> DataFrame:
    """For every rename leaving a source path: did the source exist, and with which length?"""
    ins = (on_sources.where(F.col("kind") == "in")
           .join(effective, "event_id", "left")
           .withColumn("kind", F.when(F.col("in_len").isNotNull() | F.col("_eff"), F.lit("in"))
                       .otherwise(F.lit("skip")))
           .withColumn("len", F.col("in_len"))
           .drop("in_len", "_eff"))
    rows = on_sources.where(F.col("kind") != "in").unionByName(ins)
    state = _state_before(rows).select("event_id", "kind", "rename", "sr", "cl")
    newer_close = F.col("cl").isNotNull() & (
        F.struct("cl.event_id", "cl.sub") > F.struct("sr.event_id", "sr.sub"))
    return (state.where(F.col("rename") & F.col("sr.kind").isin("set", "in"))
            .select("event_id", F.when(newer_close, F.col("cl.len")).otherwise(F.col("sr.len")).alias("in_len"),
                    F.lit(True).alias("_eff")))


def effective_renames(touches: DataFrame) -> DataFrame:
    """``event_id, in_len`` of every rename whose source existed when it happened."""
    from packrat.session import checkpoint_root
    spark = touches.sparkSession
    sources = touches.where(F.col("kind") == "in").select(F.col("src").alias("path")).distinct()
    on_sources = touches.join(sources, "path", "left_semi")
    chained = on_sources.where(F.col("kind") == "in").limit(1).count() > 0
    effective = spark.createDataFrame([], _EFFECTIVE_SCHEMA).withColumn("_eff", F.lit(True))
    outcome = _rename_outcomes(on_sources, effective)
    if not chained:
        return outcome.drop("_eff")
    checkpoint_root(spark)
    while True:
        outcome = outcome.checkpoint(eager=True)
        nxt = _rename_outcomes(on_sources, outcome).checkpoint(eager=True)
        changed = (nxt.select("event_id", "in_len").exceptAll(outcome.select("event_id", "in_len")).limit(1).count()
                   + outcome.select("event_id", "in_len").exceptAll(nxt.select("event_id", "in_len"))
                   .limit(1).count())
        outcome = nxt
        if changed == 0:
            return outcome.drop("_eff")


def final_listing(events: DataFrame) -> DataFrame:
    """Replay de-duplicated events; one row per path that exists at the end.

    Columns: ``path, length, last_event_id, last_event_time, created_event_time``
    (the last CREATE on that path, null if it only arrived by rename).
    """
    touches = _touches(events)
    moved = (touches.where(F.col("kind") == "in")
             .join(effective_renames(touches), "event_id")
             .withColumn("len", F.col("in_len")).drop("in_len"))
    rows = touches.where(F.col("kind") != "in").unionByName(moved)
    per_path = rows.groupBy("path").agg(
        F.max(F.when(F.col("kind").isin("set", "in", "remove"),
                     F.struct("event_id", "sub", "kind", "len", "event_time"))).alias("sr"),
        F.max(F.when(F.col("kind") == "close", F.struct("event_id", "sub", "len", "event_time"))).alias("cl"),
        F.max(F.when(F.col("kind") == "set", F.struct("event_id", "event_time"))).alias("cr"))
    newer_close = F.col("cl").isNotNull() & (
        F.struct("cl.event_id", "cl.sub") > F.struct("sr.event_id", "sr.sub"))
    return (per_path.where(F.col("sr.kind").isin("set", "in"))
            .select("path",
                    F.when(newer_close, F.col("cl.len")).otherwise(F.col("sr.len")).alias("length"),
                    F.when(newer_close, F.col("cl.event_id")).otherwise(F.col("sr.event_id")).alias("last_event_id"),
                    F.when(newer_close, F.col("cl.event_time")).otherwise(F.col("sr.event_time"))
                    .alias("last_event_time"),
                    F.col("cr.event_time").alias("created_event_time")))


def replay_file_events(events: DataFrame) -> DataFrame:
    """The current landing listing: ``path, length, last_event_id, last_event_time``."""
    return final_listing(dedupe_events(events)).drop("created_event_time")


def landing_snapshot_at(events: DataFrame, moment) -> DataFrame:
    """The listing as it stood at ``moment``: only events with ``event_time`` before it count."""
    from packrat.operators.landing import as_utc
    before = dedupe_events(events).where(F.col("event_time") < F.lit(as_utc(moment)))
    return final_listing(before).select("path", "length")


def abandoned_uploads(events: DataFrame) -> DataFrame:
    """Temporary ``._COPYING_`` files still present at the end, with whether their target exists."""
    listing = final_listing(dedupe_events(events))
    copying = (listing.where(F.col("path").endswith(COPYING_SUFFIX))
               .select("path", F.expr(f"substring(path, 1, length(path) - {len(COPYING_SUFFIX)})").alias("target"),
                       "length", F.col("created_event_time").alias("created_at")))
    present = listing.select(F.col("path").alias("target"), F.lit(True).alias("_there"))
    return (copying.join(present, "target", "left")
            .select("path", "target", "length", "created_at",
                    F.coalesce("_there", F.lit(False)).alias("target_exists")))


def event_landed_reconcile(events: DataFrame, landed: DataFrame) -> DataFrame:
    """Visible paths of the replayed listing against the whole-file scan."""
    replayed = (final_listing(dedupe_events(events)).where(is_visible("path"))
                .select("path", F.col("length").alias("event_length"), F.lit(True).alias("_e")))
    scanned = (landed.select("path", "length").where(is_visible("path")).distinct()
               .select("path", F.col("length").alias("scan_length"), F.lit(True).alias("_s")))
    status = (F.when(F.col("_e") & F.col("_s"), F.lit("both"))
              .when(F.col("_e"), F.lit("events_only")).otherwise(F.lit("scan_only")))
    return (replayed.join(scanned, "path", "full_outer")
            .select("path", status.alias("status"), "event_length", "scan_length"))
