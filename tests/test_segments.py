"""Segment evaluation and membership maintenance, checked against a plain-Python
evaluation of the same rules over the collected unified profiles."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from shopfold import tables
from shopfold.functions.cleaning import scrub_non_finite
from shopfold.operators import explore, segments
from shopfold.plans import views
from shopfold.schemas import SERVED_FIELDS

TIME_FIELDS = {
    "first_visit_timestamp", "last_visit_timestamp", "last_purchase_date", "last_active_date",
    "update_day", "last_support_interaction_time",
}
MAPS = {"category_preferences", "brand_preferences", "most_frequent_issue_category"}
OPS = {
    "=": lambda a, b: a == b, "!=": lambda a, b: a != b, ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
}
MISSING = object()


def literal(field, text):
    s = (text or "").strip()
    if field in TIME_FIELDS:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d")
        except ValueError:
            return None
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s):
        return None
    return float(s)


def value(row, field):
    if field in row:
        return row[field]
    if "." in field:
        col, key = field.split(".", 1)
        if col in MAPS and "." not in key:
            return (row.get(col) or {}).get(key)
    return MISSING


def valid(rule):
    return rule["operator"] in OPS and literal(rule["field"], rule["value"]) is not None


def passes(row, rule):
    if not valid(rule):
        return False
    op, lit = rule["operator"], literal(rule["field"], rule["value"])
    v = value(row, rule["field"])
    if v is None or v is MISSING or (isinstance(v, float) and math.isnan(v)):
        return op == "!="
    if isinstance(lit, dt.datetime):
        if isinstance(v, dt.datetime):
            return OPS[op](v, lit)
        if isinstance(v, dt.date):
            return OPS[op](dt.datetime.combine(v, dt.time()), lit)
        return op == "!="
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return op == "!="
    return OPS[op](float(v), lit)


def segment_members(rows, rules):
    counted = [r for r in rules if valid(r)]
    ors = [r for r in counted if r["logic"] == "OR"]
    last_and = {}
    for r in sorted(counted, key=lambda r: r["rule_id"]):
        if r["logic"] != "OR":
            last_and[r["field"]] = r
    out = set()
    for row in rows:
        if all(passes(row, r) for r in last_and.values()) and (not ors or any(passes(row, r) for r in ors)):
            out.add(row["user_id"])
    return out


@pytest.fixture(scope="module")
def unified(spark, tables_dir):
    df = views.unified_profile(spark, tables_dir)
    return df, [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def rule_rows(spark, tables_dir):
    return [r.asDict() for r in tables.segment_rules(spark, tables_dir).collect()]


def test_filter_by_rule_matches_python(spark, tables_dir, unified, rule_rows):
    df, rows = unified
    got = {(r.rule_id, r.user_id) for r in segments.filter_by_rule(df, tables.segment_rules(spark, tables_dir)).collect()}
    want = {(rule["rule_id"], row["user_id"]) for rule in rule_rows for row in rows if passes(row, rule)}
    assert got == want


def test_filter_by_rules_matches_python(spark, tables_dir, unified, rule_rows):
    df, rows = unified
    got = {(r.segment_id, r.user_id) for r in segments.filter_by_rules(df, tables.segment_rules(spark, tables_dir)).collect()}
    want = set()
    for seg in {r["segment_id"] for r in rule_rows}:
        want |= {(seg, u) for u in segment_members(rows, [r for r in rule_rows if r["segment_id"] == seg])}
    assert got == want


def test_skipped_rules_are_reported(spark, tables_dir, unified):
    df, _ = unified
    skipped = segments.skipped_rules(df, tables.segment_rules(spark, tables_dir))
    assert skipped == sorted(skipped) and len(skipped) >= 1
    with pytest.raises(ValueError):
        segments.filter_by_rules(df, tables.segment_rules(spark, tables_dir), strict=True)


def test_assign_refresh_insert_prune(spark, tables_dir, unified, rule_rows):
    df, rows = unified
    defs = tables.segment_defs(spark, tables_dir)
    rules = tables.segment_rules(spark, tables_dir)
    stored = tables.memberships(spark, tables_dir)
    at = dt.datetime(2023, 11, 16)
    active = {r.segment_id for r in defs.where("is_active").collect()}
    with_rules = {r["segment_id"] for r in rule_rows}
    assigned = segments.assign_segments(df, defs, rules, at)
    got = {(r.user_id, r.segment_id) for r in assigned.collect()}
    want = set()
    for seg in active & with_rules:
        want |= {(u, seg) for u in segment_members(rows, [r for r in rule_rows if r["segment_id"] == seg])}
    assert got == want
    assert {r.assigned_at for r in assigned.collect()} <= {at}

    stored_rows = [r.asDict() for r in stored.collect()]
    refreshed = segments.refresh_memberships(stored, assigned, segments.evaluated_segments(defs, rules))
    refreshed_pairs = sorted((r.user_id, r.segment_id, r.assigned_at) for r in refreshed.collect())
    kept = [(r["user_id"], r["segment_id"], r["assigned_at"]) for r in stored_rows
            if r["segment_id"] not in (active & with_rules)]
    assert refreshed_pairs == sorted(kept + [(u, s, at) for u, s in want])

    inserted = segments.insert_new_members(stored, assigned).collect()
    pairs = [(r.user_id, r.segment_id) for r in inserted]
    assert len(pairs) == len(set(pairs))
    stored_at = {(r["user_id"], r["segment_id"]): r["assigned_at"] for r in stored_rows}
    for r in inserted:
        assert r.assigned_at == stored_at.get((r.user_id, r.segment_id), at)

    pruned = segments.prune_memberships(stored, defs).collect()
    assert sorted(tuple(r) for r in pruned) == sorted(
        (r["user_id"], r["segment_id"], r["assigned_at"]) for r in stored_rows if r["segment_id"] in active
    )


def test_attach_lookup_and_audience(spark, tables_dir, unified):
    df, rows = unified
    members = tables.memberships(spark, tables_dir)
    defs = {r.segment_id: r.segment_name for r in tables.segment_defs(spark, tables_dir).collect()}
    member_rows = members.collect()
    lists = {}
    for m in member_rows:
        lists.setdefault(m.user_id, set()).add(m.segment_id)
    attached = {r.user_id: r for r in segments.attach_segments(df, members, tables.segment_defs(spark, tables_dir)).collect()}
    assert set(attached) == {r["user_id"] for r in rows}
    for u, r in attached.items():
        ids = sorted(lists.get(u, ()))
        assert r.segments_list == ids
        assert r.segment_names == ", ".join(defs.get(i, "Unknown") for i in ids)

    chosen = {2, 4, 8}
    audience = {m.user_id for m in member_rows if m.segment_id in chosen}
    size = segments.audience_size(df, members, sorted(chosen), 10).first()
    assert (size.total, size.pages) == (len(audience), -(-len(audience) // 10))
    everyone = segments.audience_size(df, members, [], 10).first()
    assert everyone.total == len(rows)

    in_seg = {r.user_id for r in segments.profiles_in_segments(df, members, sorted(chosen)).collect()}
    assert in_seg == audience & {r["user_id"] for r in rows}

    wanted = members.where("segment_id = 4").select("user_id").distinct()
    looked = explore.lookup_profiles(df, members, wanted).collect()
    assert {r.user_id for r in looked} == {m.user_id for m in member_rows if m.segment_id == 4} & set(attached)
    for r in looked:
        assert r.segments_list == sorted(lists[r.user_id])


def test_looked_up_profiles_are_whole(spark, tables_dir):
    looked = {r.user_id: r for r in views.lookup_profiles(spark, tables_dir).collect()}
    served = scrub_non_finite(views.unified_profile(spark, tables_dir).select(*SERVED_FIELDS))
    wanted = {r.user_id: r for r in served.collect() if r.user_id in looked}
    assert set(looked) == set(wanted)
    assert any(r.purchase_history for r in looked.values())
    for user, row in wanted.items():
        for field in SERVED_FIELDS:
            same = pytest.approx(row[field]) if isinstance(row[field], float) else row[field]
            assert looked[user][field] == same, (user, field)


def test_pages(spark, tables_dir, unified):
    df, rows = unified
    ids = sorted(r["user_id"] for r in rows)
    page = explore.page_profiles(df, 3, 10).orderBy("position").collect()
    assert [(r.user_id, r.position) for r in page] == [(u, 21 + i) for i, u in enumerate(ids[20:30])]
    for bad in [(0, 10), (1, 0), (1, 101)]:
        with pytest.raises(ValueError):
            explore.page_profiles(df, *bad)
    assert explore.page_profiles(df, 10_000, 10).count() == 0

    members = tables.memberships(spark, tables_dir)
    chosen = [2, 4, 8]
    candidates = sorted({m.user_id for m in members.collect() if m.segment_id in chosen})
    view = explore.segment_profile_page(df, members, tables.segment_defs(spark, tables_dir), chosen, 1, 10).collect()
    assert {r.user_id for r in view} == set(candidates[:10]) & set(ids)
    assert {(r.total, r.pages) for r in view} <= {(len(candidates), -(-len(candidates) // 10))}


def test_segment_sizes_after_refresh(spark, tables_dir):
    sizes = {r.segment_id: r for r in views.segment_sizes(spark, tables_dir).collect()}
    refreshed = views.refresh_memberships(spark, tables_dir)
    counts = {}
    for r in refreshed.collect():
        counts[r.segment_id] = counts.get(r.segment_id, 0) + 1
    defs = tables.segment_defs(spark, tables_dir).collect()
    assert set(sizes) == {d.segment_id for d in defs}
    for d in defs:
        assert sizes[d.segment_id].members == counts.get(d.segment_id, 0)


# Unified profiles of four made-up users (2024-01-02), for the documented rule cases.
FOUR = [
    (1, 201.0, 2, "Recent Active Buyers", None, {"acme": 0.5}, 0, dt.datetime(2024, 1, 1, 9, 11)),
    (2, 0.0, 2, "General Audience", None, {"unknow": 0.1}, 0, None),
    (3, 60000.0, 1, "High Value", None, {"zen": 0.3}, 0, dt.datetime(2024, 1, 1, 12)),
    (4, 0.0, 0, "General Audience", None, {}, 1, None),
]


@pytest.fixture()
def four(spark):
    df = spark.createDataFrame(
        FOUR,
        "user_id bigint, total_spend double, total_visits bigint, churn_risk string, "
        "avg_satisfaction_score double, brand_preferences map<string,double>, "
        "total_support_interactions bigint, last_purchase_date timestamp_ntz",
    )
    return df.withColumn("avg_satisfaction_score", F.when(F.col("user_id") == 1, F.lit(4.0)))


def members_of(spark, df, rules, strict=False):
    rule_df = spark.createDataFrame(
        [(i + 1, 1, f, o, v, lg) for i, (f, o, v, lg) in enumerate(rules)],
        "rule_id bigint, segment_id bigint, field string, operator string, value string, logic string",
    )
    return sorted(r.user_id for r in segments.filter_by_rules(df, rule_df, strict).collect())


@pytest.mark.parametrize(
    "rules,expected",
    [
        ([("total_spend", ">", "100", None)], [1, 3]),
        ([("total_spend", ">", "100", None), ("total_visits", ">=", "2", "OR")], [1]),
        ([("total_spend", ">", "100", "OR"), ("total_visits", ">=", "2", "OR")], [1, 2, 3]),
        ([("total_spend", ">", "100", None), ("total_spend", "<", "1000", "AND")], [1, 2, 4]),
        ([("churn_risk", "=", "High", None)], [1, 2, 3, 4]),
        ([("avg_satisfaction_score", "!=", "4", None)], [2, 3, 4]),
        ([("last_purchase_date", "<=", "2024-01-01", None)], []),
        ([("brand_preferences.acme", ">=", "0.5", None)], [1]),
        ([("loyalty_points", ">", "1", None)], []),
        ([("loyalty_points", "!=", "1", None)], [1, 2, 3, 4]),
        ([("total_visits", "=>", "1", None), ("total_spend", ">", "100", None)], [1, 3]),
    ],
)
def test_documented_rule_cases(spark, four, rules, expected):
    assert members_of(spark, four, rules) == expected


def test_strict_mode_applies_every_and_rule_and_rejects_bad_rules(spark, four):
    assert members_of(spark, four, [("total_spend", ">", "100", None), ("total_spend", "<", "1000", "AND")],
                      strict=True) == [1]
    with pytest.raises(ValueError):
        members_of(spark, four, [("churn_risk", "=", "High", None)], strict=True)


def test_first_middle_and_last_page_over_several_ranges(spark, unified):
    df, rows = unified
    ids = sorted(r["user_id"] for r in rows)
    last = -(-len(ids) // 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for page in (1, 7, last // 2, last, last + 1):
            found = explore.page_profiles(df, page, 10).orderBy("position").collect()
            skip = 10 * (page - 1)
            assert [tuple(r) for r in found] == [(u, skip + 1 + i) for i, u in enumerate(ids[skip : skip + 10])]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_page_reads_one_stretch_of_the_stored_index(spark, tmp_path, capsys):
    users = spark.range(0, 50_000, 1, 20).select((F.col("id") * 7 % 50_000).alias("user_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        explore.store_page_index(users, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    before = sorted(tmp_path.rglob("*"))
    for page in (1, 63, 64, 500, 501):
        found = explore.read_page(spark, str(tmp_path), page, 100)
        assert sorted(tuple(r) for r in found.collect()) == [(k, k + 1) for k in range(100 * page - 100, 100 * page) if k < 50_000]
    assert sorted(tmp_path.rglob("*")) == before
    explore.read_page(spark, str(tmp_path), 64, 100).explain("formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(_row,", capsys.readouterr().out)


def made_up_rules(spark, rows, count):
    """Random rules over every kind of field, with thresholds at, between and far from the values."""
    rng = random.Random(count)
    fields = {name: [r[name] for r in rows if r[name] is not None][:50] for name in sorted(rows[0]) if name not in MAPS | {"purchase_history"}}
    for name in sorted(MAPS):
        for key in sorted({key for r in rows for key in r[name] or {}}):
            fields[f"{name}.{key}"] = [r[name][key] for r in rows if key in (r[name] or {})][:50]
    found = []
    for k in range(count):
        name = rng.choice([*fields, "total_visits", "total_spend", "no_such_field", "brand_preferences.no such brand"])
        seen = rng.choice(fields.get(name) or [1])
        if name in TIME_FIELDS:
            text = rng.choice([str(seen)[:10], "2023-11-01", "1850-01-01", "2023-13-01"])
        elif isinstance(seen, (int, float)) and not isinstance(seen, bool):
            text = rng.choice([repr(seen), f" {seen + 0.5}", f"-{abs(seen)}.25", "0", "99999999999999999999", "-99999999999999999999.5", "x"])
        else:
            text = "5"
        found.append((k, rng.randint(1, max(2, count // 3)), name, rng.choice([*OPS, "=>"]), text, rng.choice(["AND", "OR", None])))
    return spark.createDataFrame(found, "rule_id long, segment_id long, field string, operator string, value string, logic string")


def test_the_rule_index_gives_the_members_of_compiled_rules(spark, tables_dir, unified, monkeypatch):
    df, rows = unified
    df = df.where("user_id % 5 = 0 or total_visits > 50").checkpoint()
    for rules in (tables.segment_rules(spark, tables_dir), made_up_rules(spark, rows, 200)):
        for evaluate in (segments.filter_by_rule, segments.filter_by_rules):
            monkeypatch.setattr(segments, "COMPILED_RULES", 1000)
            compiled = sorted(tuple(r) for r in evaluate(df, rules).collect())
            monkeypatch.setattr(segments, "COMPILED_RULES", 0)
            assert sorted(tuple(r) for r in evaluate(df, rules).collect()) == compiled
            monkeypatch.setattr(segments, "INDEXED_RULES", rules.count() // 4)
            assert len(list(segments._portions(rules))) > 1
            assert sorted(tuple(r) for r in evaluate(df, rules).collect()) == compiled
            monkeypatch.setattr(segments, "INDEXED_RULES", 1_000_000)


def test_many_rules_are_evaluated_in_one_scan(spark, four, capsys):
    """30,000 segments, each a range of one spend value."""
    rules = spark.range(60_000).selectExpr(
        "id as rule_id", "id div 2 as segment_id", "'total_spend' as field", "if(id % 2 = 0, '>=', '<') as operator",
        "cast(id div 2 + id % 2 as string) as value", "if(id % 2 = 0, 'AND', 'OR') as logic",
    )
    found = segments.filter_by_rules(four, rules)
    found.explain("formatted")
    assert capsys.readouterr().out.count("MapInPandas") <= 3  # in the tree, in the details, and no more
    spends = {r.user_id: r.total_spend for r in four.collect() if r.total_spend is not None}
    expected = {(int(spend), user) for user, spend in spends.items() if 0 <= spend < 30_000}
    assert {tuple(r) for r in found.collect()} == expected


def test_segment_and_list_views_read_only_what_they_need(spark, tables_dir, capsys):
    def plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    rules = plan(views.filter_by_rules(spark, tables_dir))
    assert "category_preferences" in rules
    for line in rules.splitlines():
        if line.startswith("ReadSchema"):
            assert "purchase_history" not in line and "product_id" not in line
    for line in plan(views.attach_segments(spark, tables_dir)).splitlines():
        if line.startswith("ReadSchema"):
            assert not any(c in line for c in ("purchase_history", "preferences", "category_code", "brand", "product_id"))


def test_membership_changes(spark, tables_dir):
    stored = tables.memberships(spark, tables_dir)
    refreshed = views.refresh_memberships(spark, tables_dir)
    before = {(r.segment_id, r.user_id) for r in stored.collect()}
    after = {(r.segment_id, r.user_id) for r in refreshed.collect()}
    got = {(r.segment_id, r.user_id, r.change) for r in segments.membership_changes(stored, refreshed).collect()}
    want = {(s, u, "joined") for s, u in after - before} | {(s, u, "left") for s, u in before - after}
    assert got == want


def test_refresh_of_chosen_segments_leaves_the_others_as_stored(spark, tables_dir):
    chosen = {3, 8, 9, 11}
    stored = {tuple(r) for r in tables.memberships(spark, tables_dir).select("user_id", "segment_id", "assigned_at").collect()}
    found = [tuple(r) for r in views.refresh_chosen_segments(spark, tables_dir, chosen).collect()]
    assert len({r[:2] for r in found}) == len(found)
    assert {r for r in found if r[1] not in chosen} == {r for r in stored if r[1] not in chosen}
    whole = {tuple(r) for r in views.refresh_memberships(spark, tables_dir).collect()}
    active = {r.segment_id for r in segments.active_segments(tables.segment_defs(spark, tables_dir)).collect()}
    assert {r for r in found if r[1] in chosen & active} == {r for r in whole if r[1] in chosen & active}
    assert not {r for r in found if r[1] in chosen - active}
    with pytest.raises(ValueError, match="99"):
        views.refresh_chosen_segments(spark, tables_dir, (3, 99))
