"""The segment job: evaluate every active segment with rules and store the memberships
as a new snapshot (never over the table being read)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.operators import segments as seg
from shopfold.schemas import MEMBERS


def refresh_segments(
    profiles: DataFrame,
    stored: DataFrame,
    segment_defs: DataFrame,
    rules: DataFrame,
    at,
    out_path: str,
) -> DataFrame:
    """Writes the refreshed memberships to ``out_path`` and returns them read back."""
    candidates = seg.assign_segments(profiles, segment_defs, rules, at)
    evaluated = seg.evaluated_segments(segment_defs, rules)
    refreshed = seg.refresh_memberships(stored, candidates, evaluated)
    refreshed.write.mode("errorifexists").parquet(out_path)
    return profiles.sparkSession.read.schema(MEMBERS).parquet(out_path)


def refresh_chosen_segments(
    profiles: DataFrame,
    stored: DataFrame,
    segment_defs: DataFrame,
    rules: DataFrame,
    ids: Iterable[int],
    at,
    out_path: str,
) -> DataFrame:
    """Re-evaluates the segments ``ids`` only and writes all memberships to ``out_path``.

    A chosen segment that is active and has rules gets its current matches; one that
    is active without rules keeps its members; an inactive one loses them. Raises
    ValueError for ids that no definition has, before anything is written.
    """
    ids = set(ids)
    chosen = segment_defs.where(F.col("segment_id").isin(sorted(ids)))
    known = {r.segment_id for r in chosen.select("segment_id").distinct().collect()}
    if unknown := ids - known:
        raise ValueError(f"undefined segments: {sorted(unknown)}")
    inactive = chosen.select("segment_id").join(seg.active_segments(chosen), "segment_id", "left_anti")
    candidates = seg.assign_segments(profiles, chosen, rules, at)
    replaced = inactive.union(seg.evaluated_segments(chosen, rules))
    refreshed = seg.refresh_memberships(stored, candidates, replaced)
    refreshed.write.mode("errorifexists").parquet(out_path)
    return profiles.sparkSession.read.schema(MEMBERS).parquet(out_path)
