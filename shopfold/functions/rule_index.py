"""Segment rules as data: thresholds sorted per field, looked up for batches of profiles.

Sorted thresholds t0 < t1 < ... cut the values of a field into places: 0 below t0,
1 at t0, 2 between t0 and t1, and so on. One binary search finds a value's place, and
every rule passes a range of places. So a batch is compared with all rules by small
integers, and the plan stays the same however many rules there are.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfold.functions.rules import OPERATORS, Rule, parse_value
from shopfold.schemas import MAP_FIELDS

log = logging.getLogger("shopfold.rules")

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)
_EPOCH = dt.datetime(1970, 1, 1)
#: The place of a missing value, which only != passes, and one beyond all places.
_MISSING, _BEYOND = -1, 2**31 - 1
#: Comparisons of a profile with a rule held in memory at once.
_CELLS = 4_000_000


@dataclass
class _Test:
    """A rule on a field as a range of places; ``negated`` for !=."""

    rule: Rule
    field: str
    threshold: int | float | None = None  # None: the range holds for every threshold
    operator: str = "="


def _field(name: str, schema: T.StructType) -> T.DataType | None:
    """Type of the value that a rule's field names, None if there is none."""
    if name in schema.names:
        return schema[name].dataType
    column, _, key = name.partition(".")
    if key and "." not in key and column in MAP_FIELDS and column in schema.names:
        return schema[column].dataType.valueType
    return None


def _test(rule: Rule, schema: T.StructType) -> _Test | None:
    """The rule with a threshold in the field's own type; None if it is invalid."""
    value = parse_value(rule.field, rule.value)
    if rule.operator not in OPERATORS or value is None:
        return None
    kind = _field(rule.field, schema)
    if isinstance(value, dt.datetime):
        if not isinstance(kind, _TIMES):
            return _Test(rule, "", None, rule.operator)
        return _Test(rule, rule.field, (value - _EPOCH) // dt.timedelta(microseconds=1), rule.operator)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return _Test(rule, rule.field, float(value), rule.operator)
    if not isinstance(kind, _WHOLE):
        return _Test(rule, "", None, rule.operator)
    return _whole(rule, value)


def _whole(rule: Rule, value: Decimal) -> _Test:
    """A comparison of whole numbers with a decimal one, as one with a whole number."""
    low, operator = math.floor(value), rule.operator
    if value != low:  # strictly between low and low + 1
        if operator in ("=", "!="):
            return _Test(rule, rule.field, None, operator)
        operator = "<=" if operator in ("<", "<=") else ">"
    if not -(2**63) <= low < 2**63:
        below = low < 0  # every value is above such a threshold
        passes = operator in ((">", ">=") if below else ("<", "<="))
        return _Test(rule, rule.field, None, "any" if passes else "!=" if operator == "!=" else "=")
    return _Test(rule, rule.field, low, operator)


class RuleIndex:
    """All valid rules of a portion of segments, ready to be sent to the executors."""

    def __init__(self, rules: list[Rule], schema: T.StructType):
        found = [(rule, _test(rule, schema)) for rule in rules]
        self.skipped = [rule.rule_id for rule, test in found if test is None]
        tests = [test for _, test in found if test is not None]
        self.fields = sorted({test.field for test in tests if test.field})
        at = {name: k for k, name in enumerate(self.fields)}
        self.thresholds = [self._sorted(tests, name, schema) for name in self.fields]
        self.rule_ids = np.array([test.rule.rule_id for test in tests], dtype=np.int64)
        # A rule without a field reads the column after the last, where every value is missing.
        self.column = np.array([at.get(test.field, len(at)) for test in tests], dtype=np.int64)
        self.low, self.high = np.ones(len(tests), dtype=np.int32), np.zeros(len(tests), dtype=np.int32)
        self.negated = np.array([test.operator == "!=" for test in tests], dtype=bool)
        for k, test in enumerate(tests):
            if test.operator == "any":
                self.low[k], self.high[k] = 0, _BEYOND
            elif test.threshold is not None:
                place = 2 * int(np.searchsorted(self.thresholds[self.column[k]], test.threshold)) + 1
                self.low[k] = {">": place + 1, "<": 0, "<=": 0}.get(test.operator, place)
                self.high[k] = {"<": place - 1, ">": _BEYOND, ">=": _BEYOND}.get(test.operator, place)

    @staticmethod
    def _sorted(tests: list[_Test], name: str, schema: T.StructType) -> np.ndarray:
        kind = np.float64 if isinstance(_field(name, schema), (T.FloatType, T.DoubleType)) else np.int64
        return np.unique(np.array([t.threshold for t in tests if t.field == name and t.threshold is not None], dtype=kind))

    def places(self, batch: pd.DataFrame) -> np.ndarray:
        """Place of every profile's value in each field, and a last column of missing ones."""
        found = np.full((len(batch), len(self.fields) + 1), _MISSING, dtype=np.int32)
        by_map: dict[str, dict[str, int]] = {}
        for k, name in enumerate(self.fields):
            if f"value {k}" in batch.columns:
                known = ~batch[f"missing {k}"].to_numpy(dtype=bool)
                found[known, k] = self._place(k, batch[f"value {k}"].to_numpy()[known])
            else:
                column, _, key = name.partition(".")
                by_map.setdefault(column, {})[key] = k
        for column, keys in by_map.items():
            sizes = batch[f"keys {column}"].map(len).to_numpy()
            if not sizes.sum():
                continue
            rows = np.repeat(np.arange(len(batch)), sizes)
            own = np.array([keys.get(key, -1) for part in batch[f"keys {column}"] for key in part])
            values = np.concatenate(batch[f"values {column}"].to_list())
            known = ~np.concatenate(batch[f"missing {column}"].to_list()).astype(bool)
            for k in np.unique(own[own >= 0]).tolist():
                here = (own == k) & known
                found[rows[here], k] = self._place(k, values[here])
        return found

    def _place(self, k: int, values: np.ndarray) -> np.ndarray:
        thresholds = self.thresholds[k]
        values = values.astype(thresholds.dtype)
        left, right = (np.searchsorted(thresholds, values, side) for side in ("left", "right"))
        return (left + right).astype(np.int32)

    def passed(self, batch: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
        """For portions of the batch, which profile (row) passes which rule (column)."""
        places = self.places(batch)
        step = max(1, _CELLS // max(1, len(self.rule_ids)))
        for start in range(0, len(batch), step):
            own = places[start : start + step, self.column]
            yield slice(start, start + step), ((own >= self.low) & (own <= self.high)) ^ self.negated


def _columns(index: RuleIndex, schema: T.StructType) -> Iterator[Column]:
    """What the index reads: values without NULL beside flags, so that long integers stay exact."""
    maps = set()
    for k, name in enumerate(index.fields):
        if name in schema.names:
            is_time = isinstance(schema[name].dataType, _TIMES)
            value = F.unix_micros(F.col(name).cast("timestamp_ntz").cast("timestamp")) if is_time else F.col(name)
            yield F.coalesce(value, F.lit(0)).alias(f"value {k}")
            yield value.isNull().alias(f"missing {k}")
        else:
            maps.add(name.partition(".")[0])
    for name in sorted(maps):
        entries = F.coalesce(F.map_entries(name), F.array())
        yield F.transform(entries, lambda entry: entry["key"]).alias(f"keys {name}")
        yield F.transform(entries, lambda entry: F.coalesce(entry["value"], F.lit(0))).alias(f"values {name}")
        yield F.transform(entries, lambda entry: entry["value"].isNull()).alias(f"missing {name}")


def look_up_rules(profiles: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows (rule_id, user_id) for every valid rule that a profile passes."""
    index = RuleIndex(rules, profiles.schema)
    return _look_up(profiles, index, "rule_id", index.rule_ids, lambda passed: passed)


def look_up_segments(profiles: DataFrame, rules: list[Rule], strict: bool = False) -> DataFrame:
    """Rows (segment_id, user_id) for every segment of ``rules`` that a profile matches.

    ``rules`` holds all rules of its segments; they are combined as
    ``shopfold.functions.rules.segment_predicate`` does.
    """
    index = RuleIndex(rules, profiles.schema)
    if index.skipped:
        if strict:
            raise ValueError(f"invalid rules: {index.skipped}")
        log.warning("skipped rules %s", index.skipped)
    segments = np.unique(np.array([rule.segment_id for rule in rules], dtype=np.int64))
    place = {int(segment): k for k, segment in enumerate(segments)}
    by_id = {rule.rule_id: rule for rule in rules}
    all_of, any_of = {}, {}
    for k in np.argsort(index.rule_ids, kind="stable").tolist():
        rule = by_id[int(index.rule_ids[k])]
        if rule.logic == "OR":
            any_of[rule.segment_id, k] = k
        else:  # of several rules on one field the last one counts
            all_of[rule.segment_id, k if strict else rule.field] = k
    groups = [_grouped(chosen, place) for chosen in (all_of, any_of)]

    def matches(passed: np.ndarray) -> np.ndarray:
        hits = np.ones((len(passed), len(segments)), dtype=bool)
        for combine, (columns, starts, own) in zip((np.logical_and, np.logical_or), groups):
            if len(columns):
                hits[:, own] &= combine.reduceat(passed[:, columns], starts, axis=1)
        return hits

    return _look_up(profiles, index, "segment_id", segments, matches)


def _grouped(chosen: dict[tuple, int], place: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rule columns in order of segment, where each segment starts, and the segments' places."""
    rows = np.array(sorted((place[key[0]], k) for key, k in chosen.items()), dtype=np.int64).reshape(-1, 2)
    own, starts = np.unique(rows[:, 0], return_index=True)
    return rows[:, 1], starts, own


def _look_up(
    profiles: DataFrame, index: RuleIndex, name: str, ids: np.ndarray, combine: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    shared = profiles.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            users = batch["user_id"].to_numpy()
            for part, passed in shared.value.passed(batch):
                user, column = np.nonzero(combine(passed))
                yield pd.DataFrame({name: ids[column], "user_id": users[part][user]})

    return profiles.select("user_id", *_columns(index, profiles.schema)).mapInPandas(run, f"{name} bigint, user_id bigint")
