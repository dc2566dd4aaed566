"""Segment rules compiled into Column predicates.

A rule is (field, operator, value). The field is a profile column, or
``map_column.key`` for a key of a preference or issue map. Values are
``YYYY-MM-DD`` dates (midnight) for time fields and decimal numbers otherwise.
A NULL or missing field, and a number compared with a non-numeric field, pass
only ``!=``. Rules with an unknown operator or an unparseable value pass
nobody; when combined into a segment they are skipped and reported.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfold.schemas import MAP_FIELDS, TIME_FIELDS

log = logging.getLogger("shopfold.rules")

OPERATORS = ("=", "!=", ">", ">=", "<", "<=")
_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    segment_id: int
    field: str
    operator: str
    value: str
    logic: str | None


@dataclass
class CompiledRule:
    rule: Rule
    predicate: Column | None  # None when the rule is invalid (passes nobody)
    reason: str | None = None

    @property
    def valid(self) -> bool:
        return self.predicate is not None

    @property
    def is_or(self) -> bool:
        return self.rule.logic == "OR"


def parse_value(field_name: str, text: str | None):
    """The literal a rule compares with, or None when the text does not parse."""
    if text is None:
        return None
    s = text.strip()
    if field_name in TIME_FIELDS:
        if not _DATE.match(s):
            return None
        try:
            return dt.datetime.combine(dt.date.fromisoformat(s), dt.time())
        except ValueError:
            return None
    if not _NUMBER.match(s):
        return None
    return Decimal(s)


def _resolve(field_name: str, schema: T.StructType) -> tuple[Column | None, T.DataType | None]:
    """The column a field names and its type; (None, None) when it cannot be reached."""
    names = {f.name: f.dataType for f in schema.fields}
    if field_name in names:
        return F.col(field_name), names[field_name]
    if "." in field_name:
        col_name, key = field_name.split(".", 1)
        if col_name in MAP_FIELDS and col_name in names and "." not in key:
            map_type = names[col_name]
            return F.try_element_at(F.col(col_name), F.lit(key)), map_type.valueType
    return None, None


def compile_rule(rule: Rule, schema: T.StructType) -> CompiledRule:
    if rule.operator not in OPERATORS:
        return CompiledRule(rule, None, f"unknown operator {rule.operator!r}")
    literal = parse_value(rule.field, rule.value)
    if literal is None:
        return CompiledRule(rule, None, f"value {rule.value!r} does not parse")
    col, dtype = _resolve(rule.field, schema)
    op = rule.operator
    if col is None:
        # A missing field is NULL: it passes only !=.
        return CompiledRule(rule, F.lit(op == "!="))
    if isinstance(literal, dt.datetime):
        if not isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return CompiledRule(rule, F.lit(op == "!="))
        lit = F.lit(literal.isoformat(sep=" ")).cast("timestamp_ntz")
        value = col.cast("timestamp_ntz")
    else:
        if not isinstance(dtype, _NUMERIC):
            return CompiledRule(rule, F.lit(op == "!="))
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            lit = F.lit(float(literal))
        else:
            lit = F.lit(literal)
        value = col
    cmp = {
        "=": value == lit,
        "!=": value != lit,
        ">": value > lit,
        ">=": value >= lit,
        "<": value < lit,
        "<=": value <= lit,
    }[op]
    if op == "!=":
        return CompiledRule(rule, value.isNull() | cmp)
    # Spark takes a comparison with a number beyond the field's type for true even of NULL.
    return CompiledRule(rule, value.isNotNull() & F.coalesce(cmp, F.lit(False)))


@dataclass
class SegmentPredicate:
    segment_id: int
    predicate: Column
    skipped: list[int] = field(default_factory=list)


def segment_predicate(rules: list[CompiledRule], segment_id: int, strict: bool = False) -> SegmentPredicate:
    """Combine one segment's compiled rules.

    Invalid rules are skipped (reported), or raise with ``strict``. OR rules
    (logic exactly ``OR``) form one disjunction; all others are AND rules, of
    which only the highest rule_id per field counts unless ``strict``, where
    every AND rule applies. With no rule left, everyone matches.
    """
    skipped = [c.rule.rule_id for c in rules if not c.valid]
    if skipped:
        if strict:
            reasons = "; ".join(f"{c.rule.rule_id}: {c.reason}" for c in rules if not c.valid)
            raise ValueError(f"segment {segment_id} has invalid rules: {reasons}")
        log.warning("segment %s: skipped rules %s", segment_id, skipped)
    valid = sorted((c for c in rules if c.valid), key=lambda c: c.rule.rule_id)
    ors = [c.predicate for c in valid if c.is_or]
    ands: dict[str, Column] | list[Column]
    if strict:
        ands = [c.predicate for c in valid if not c.is_or]
    else:
        by_field: dict[str, Column] = {}
        for c in valid:
            if not c.is_or:
                by_field[c.rule.field] = c.predicate
        ands = list(by_field.values())
    pred = F.lit(True)
    for p in ands:
        pred = pred & p
    if ors:
        any_or = ors[0]
        for p in ors[1:]:
            any_or = any_or | p
        pred = pred & any_or
    return SegmentPredicate(segment_id, pred, skipped)


def rules_from_rows(rows) -> list[Rule]:
    return [
        Rule(int(r["rule_id"]), int(r["segment_id"]), r["field"], r["operator"], r["value"], r["logic"])
        for r in rows
    ]
