"""Saved limiter state: clean the latest snapshot, export and merge new state.

A daily run continues each limiter from the last grants the previous run
saved.  The state of one (request_key, client_id) is at most ``burst``
grant times, so every table here is bounded by clients times burst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.decide import GRANTED, LIMITER_KEY, PRIOR
from tollgate.operators.route import join_small


def latest_snapshot(snapshots: DataFrame, policies: DataFrame) -> DataFrame:
    """The usable prior state: the latest snapshot per policy and client, cleaned.

    The grant times of the latest snapshot lose null elements, are sorted and
    keep only the last ``burst`` values; ``first_seen_ms`` is the earliest
    over all of the pair's snapshots.  Pairs whose key has no valid policy
    are dropped.  ``max_by`` is combined map-side, so a client with many
    snapshots is no hot spot.
    """
    latest = snapshots.groupBy(*LIMITER_KEY).agg(
        F.max("saved_at_ms").alias("saved_at_ms"),
        F.max_by("grant_times", "saved_at_ms").alias("_times"),
        F.min("first_seen_ms").alias("first_seen_ms"))
    with_policy = join_small(latest, policies.select("request_key", "burst"), "request_key")
    cleaned = F.sort_array(F.filter(F.coalesce(F.col("_times"), F.array().cast("array<bigint>")),
                                    lambda t: t.isNotNull()))
    kept = F.slice(F.col("_clean"), F.greatest(F.size("_clean") - F.col("burst") + 1, F.lit(1)),
                   F.col("burst"))
    return (with_policy.withColumn("_clean", cleaned)
            .select(*LIMITER_KEY, "saved_at_ms", kept.alias("grant_times"), "first_seen_ms"))


def export_state(decided: DataFrame, prior_state: DataFrame | None = None) -> DataFrame:
    """Limiter state at the end of a run, ready to save for the next one.

    ``decided`` must come from ``decide(..., keep_sequence=True)``.  Per pair
    with a new grant: the last ``burst`` grant times of the combined
    sequence (prior grants, then new ones), the run's latest grant as
    ``saved_at_ms``, and the earliest first-seen time of prior state and
    new grants.
    """
    queue = decided.where(F.col("outcome").isin(GRANTED, PRIOR))
    tail = queue.where(F.col("_seq") >= F.col("_pair_total") - F.col("burst"))
    state = (tail.groupBy(*LIMITER_KEY)
             .agg(F.sort_array(F.collect_list("granted_ms")).alias("grant_times"),
                  F.max((F.col("outcome") == GRANTED).cast("int")).alias("_new"))
             .where(F.col("_new") == 1).drop("_new"))
    new = decided.where(F.col("outcome") == GRANTED)
    firsts = new.groupBy(*LIMITER_KEY).agg(F.min("received_ms").alias("_first_new"))
    # The run's latest grant: one number, the same on every exported row.
    saved_at = new.agg(F.max("granted_ms")).first()[0]
    out = state.join(firsts, LIMITER_KEY)
    if prior_state is not None:
        out = out.join(prior_state.select(*LIMITER_KEY, F.col("first_seen_ms").alias("_first_prior")),
                       LIMITER_KEY, "left")
        first = F.least(F.col("_first_prior"), F.col("_first_new"))
    else:
        first = F.col("_first_new")
    return out.select(*LIMITER_KEY, F.lit(saved_at).cast("long").alias("saved_at_ms"),
                      "grant_times", first.alias("first_seen_ms"))


def merge_state(saved: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert exported state into saved state: one current row per pair.

    A pair in the export takes its saved time and grant times; other pairs
    keep theirs.  First-seen is the earlier of the two.  Merging the same
    export twice changes nothing.
    """
    s = saved.select(*LIMITER_KEY, F.col("saved_at_ms").alias("_s_at"),
                     F.col("grant_times").alias("_s_times"), F.col("first_seen_ms").alias("_s_first"))
    e = exported.select(*LIMITER_KEY, F.col("saved_at_ms").alias("_e_at"),
                        F.col("grant_times").alias("_e_times"), F.col("first_seen_ms").alias("_e_first"),
                        F.lit(True).alias("_in_export"))
    both = s.join(e, LIMITER_KEY, "full_outer")
    in_export = F.coalesce(F.col("_in_export"), F.lit(False))
    return both.select(
        *LIMITER_KEY,
        F.when(in_export, F.col("_e_at")).otherwise(F.col("_s_at")).alias("saved_at_ms"),
        F.when(in_export, F.col("_e_times")).otherwise(F.col("_s_times")).alias("grant_times"),
        F.least(F.col("_e_first"), F.col("_s_first")).alias("first_seen_ms"))


def merge_registry(snapshots: DataFrame, decisions: DataFrame, policies: DataFrame) -> DataFrame:
    """Client registry across runs: saved first-seen dates merged with new grants."""
    saved = (snapshots.where(F.col("first_seen_ms").isNotNull())
             .select(*LIMITER_KEY, "first_seen_ms"))
    new = (decisions.where(F.col("outcome") == GRANTED)
           .select(*LIMITER_KEY, F.col("received_ms").alias("first_seen_ms")))
    firsts = saved.unionByName(new).groupBy(*LIMITER_KEY).agg(F.min("first_seen_ms").alias("first_seen_ms"))
    return (join_small(firsts, policies.select("request_key", "burst", "period_ms"), "request_key")
            .select("request_key", "client_id", "burst", "period_ms", "first_seen_ms"))
