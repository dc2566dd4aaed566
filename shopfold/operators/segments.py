"""Rule-based segments: evaluation over profiles and maintenance of memberships.

A few rules become Column predicates: each profile emits the ids of the rules or
segments it passes, with no join and no shuffle. Many rules are looked up in an index
of their thresholds instead, so that the plan does not grow with them. Either way the
profiles are read once. Memberships are joined with the segment definitions, whose
size Spark knows, so it broadcasts them when they are few.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfold.functions.cleaning import scrub_non_finite
from shopfold.functions.rule_index import look_up_rules, look_up_segments
from shopfold.functions.rules import Rule, compile_rule, rules_from_rows, segment_predicate

# Up to so many rules become part of the plan; more are sent to the executors as an index.
COMPILED_RULES = 1000
# Rules in one index, which takes about 100 bytes for each; the profiles are read once per index.
INDEXED_RULES = 1_000_000


def active_segments(segments: DataFrame) -> DataFrame:
    """Ids (segment_id) of the active segments."""
    return segments.where(F.col("is_active") & F.col("segment_id").isNotNull()).select("segment_id").distinct()


def _portions(rules: DataFrame) -> Iterator[list[Rule]]:
    """The rules in order of segment, in portions of about INDEXED_RULES; a segment's rules stay together."""
    columns = rules.select("rule_id", "segment_id", "field", "operator", "value", "logic")
    portion: list[Rule] = []
    ordered = (rules_from_rows([row])[0] for row in columns.orderBy("segment_id", "rule_id").toLocalIterator())
    for _, own in groupby(ordered, key=lambda rule: rule.segment_id):
        found = list(own)
        if portion and len(portion) + len(found) > INDEXED_RULES:
            yield portion
            portion = []
        portion += found
    if portion:
        yield portion


def _evaluate(profiles: DataFrame, rules: DataFrame, id_name: str, compiled: Callable[[list[Rule], StructType], list[tuple[int, Column]]],
              looked_up: Callable[[DataFrame, list[Rule]], DataFrame]) -> DataFrame:
    """Rows (id, user_id) for every rule or segment that a profile passes."""
    profiles = scrub_non_finite(profiles).where(F.col("user_id").isNotNull())
    parts = []
    for portion in _portions(rules):
        if len(portion) > COMPILED_RULES:
            parts.append(looked_up(profiles, portion))
        elif found := compiled(portion, profiles.schema):
            hits = F.array_compact(F.array(*[F.when(pred, F.lit(i).cast("bigint")) for i, pred in found]))
            parts.append(profiles.select(F.explode(hits).alias(id_name), "user_id"))
    if not parts:
        return profiles.sparkSession.createDataFrame([], f"{id_name} bigint, user_id bigint")
    return reduce(DataFrame.union, parts)


def filter_by_rule(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (rule_id, user_id): each rule evaluated on its own.

    Invalid rules (unknown operator, unparseable value) pass nobody.
    """

    def predicates(portion: list[Rule], schema: StructType) -> list[tuple[int, Column]]:
        found = [compile_rule(rule, schema) for rule in portion]
        return [(c.rule.rule_id, c.predicate) for c in found if c.valid]

    return _evaluate(profiles, rules, "rule_id", predicates, look_up_rules)


def skipped_rules(profiles: DataFrame, rules: DataFrame) -> list[int]:
    """Ids of the rules a segment evaluation skips."""
    schema = scrub_non_finite(profiles).schema
    return sorted(rule.rule_id for portion in _portions(rules) for rule in portion if not compile_rule(rule, schema).valid)


def filter_by_rules(profiles: DataFrame, rules: DataFrame, strict: bool = False) -> DataFrame:
    """Rows (segment_id, user_id) for every segment of the rule table and matching user."""

    def predicates(portion: list[Rule], schema: StructType) -> list[tuple[int, Column]]:
        by_segment = groupby(portion, key=lambda rule: rule.segment_id)
        return [
            (segment, segment_predicate([compile_rule(rule, schema) for rule in own], segment, strict).predicate)
            for segment, own in by_segment
        ]

    return _evaluate(profiles, rules, "segment_id", predicates, lambda rows, portion: look_up_segments(rows, portion, strict))


def evaluated_segments(segments: DataFrame, rules: DataFrame) -> DataFrame:
    """Ids (segment_id) of active segments that have at least one rule."""
    return active_segments(segments).join(rules.select("segment_id"), "segment_id", "left_semi")


def assign_segments(profiles: DataFrame, segments: DataFrame, rules: DataFrame, at,
                    strict: bool = False) -> DataFrame:
    """New members (user_id, segment_id, assigned_at) of every active segment with rules."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    stamp = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    rules = rules.join(active_segments(segments), "segment_id", "left_semi")
    return filter_by_rules(profiles, rules, strict).select("user_id", "segment_id", stamp.alias("assigned_at"))


def insert_new_members(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored pairs unchanged plus candidate pairs not yet stored."""
    new = candidates.join(stored.select("user_id", "segment_id"), ["user_id", "segment_id"], "left_anti")
    return stored.select("user_id", "segment_id", "assigned_at").unionByName(
        new.select("user_id", "segment_id", "assigned_at")
    )


def refresh_memberships(stored: DataFrame, candidates: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Members of the ``evaluated`` segments (segment_id) replaced by the candidates; others kept."""
    kept = stored.join(evaluated, "segment_id", "left_anti")
    return kept.select("user_id", "segment_id", "assigned_at").unionByName(
        candidates.select("user_id", "segment_id", "assigned_at")
    )


def prune_memberships(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Members of segments that exist and are active."""
    kept = members.join(active_segments(segments), "segment_id", "left_semi")
    return kept.select("user_id", "segment_id", "assigned_at")


def user_segment_lists(members: DataFrame) -> DataFrame:
    """Per user, the ascending list of distinct segment ids (bounded by the number of segments)."""
    return members.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set("segment_id")).alias("segments_list")
    )


def segment_name_lists(members: DataFrame, segments: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Per user: sorted segment ids and their names joined by ", " (``unknown`` for ids
    missing from the definitions)."""
    names = segments.groupBy("segment_id").agg(F.max("segment_name").alias("segment_name"))
    known = members.where(F.col("user_id").isNotNull() & F.col("segment_id").isNotNull())
    named = known.select("user_id", "segment_id").join(names, "segment_id", "left")
    entry = F.struct("segment_id", F.coalesce("segment_name", F.lit(unknown)).alias("name"))
    lists = named.groupBy("user_id").agg(F.array_sort(F.collect_set(entry)).alias("entries"))
    return lists.select(
        "user_id",
        F.col("entries.segment_id").alias("segments_list"),
        F.array_join("entries.name", ", ").alias("segment_names"),
    )


def attach_segments(profiles: DataFrame, members: DataFrame, segments: DataFrame) -> DataFrame:
    """Every profile with its segment ids (empty if none) and their display names."""
    lists = segment_name_lists(members, segments)
    return profiles.select("user_id").join(lists, "user_id", "left").select(
        "user_id",
        F.coalesce("segments_list", F.array().cast("array<bigint>")).alias("segments_list"),
        F.coalesce("segment_names", F.lit("")).alias("segment_names"),
    )


def chosen_members(members: DataFrame, segment_ids) -> DataFrame:
    ids = [int(i) for i in segment_ids]
    return members.where(F.col("segment_id").isin(ids) & F.col("user_id").isNotNull()).select("user_id")


def profiles_in_segments(profiles: DataFrame, members: DataFrame, segment_ids) -> DataFrame:
    """Profiles belonging to any chosen segment, each once."""
    return profiles.join(chosen_members(members, segment_ids), "user_id", "left_semi")


def audience_size(profiles: DataFrame, members: DataFrame, segment_ids, size: int) -> DataFrame:
    """One row (total, pages): distinct users of the chosen segments, or all profiles
    when none is chosen, and the number of pages of ``size``."""
    if size < 1:
        raise ValueError("page size must be at least 1")
    if segment_ids:
        total = chosen_members(members, segment_ids).agg(F.count_distinct("user_id").alias("total"))
    else:
        total = profiles.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.col("total").cast("bigint").alias("total"),
        F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("pages"),
    )


def segment_sizes(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Every defined segment with its state and member count (0 when none)."""
    counts = members.groupBy("segment_id").agg(F.count(F.lit(1)).alias("members"))
    return segments.select("segment_id", "segment_name", "is_active").join(counts, "segment_id", "left").select(
        "segment_id", "segment_name", "is_active", F.coalesce("members", F.lit(0).cast("bigint")).alias("members")
    )


def membership_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Rows (segment_id, user_id, change) for pairs that joined or left in a refresh.

    Pairs present on both sides (re-stamped or not) are unchanged and give no row.
    """
    before = stored.select("user_id", "segment_id").distinct().withColumn("_before", F.lit(True))
    after = refreshed.select("user_id", "segment_id").distinct().withColumn("_after", F.lit(True))
    both = before.join(after, ["user_id", "segment_id"], "full")
    change = F.when(F.col("_before").isNull(), F.lit("joined")).when(F.col("_after").isNull(), F.lit("left"))
    return both.select("segment_id", "user_id", change.alias("change")).where(F.col("change").isNotNull())
