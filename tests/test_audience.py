from itertools import combinations

import pytest

from shopfold import tables
from shopfold.operators import audience
from shopfold.session import stored


@pytest.fixture(scope="module")
def members(spark):
    # Made-up memberships: segment 1 fills two pieces of its bitmap, ids are large and have gaps.
    many = spark.range(40_000).selectExpr("id * 1000003 - 5 AS user_id", "1L AS segment_id")
    few = spark.createDataFrame([(-5, 2), (-5, 2), (999998, 2), (7, 2), (7, 3), (None, 3)], "user_id bigint, segment_id bigint")
    return many.unionByName(few)


def test_every_choice_of_segments_is_counted_exactly(spark, members):
    bitmaps = stored(audience.segment_bitmaps(members), "bitmaps")
    assert bitmaps.where("segment_id = 1").count() > 1
    rows = {(r.segment_id, r.user_id) for r in members.dropna().collect()}
    for size in range(4):
        for chosen in combinations((1, 2, 3), size):
            users = {u for s, u in rows if s in chosen}
            assert audience.reach(bitmaps, chosen).first().total == len(users)
            added = {r.segment_id: (r.members, r.new_users) for r in audience.added_reach(bitmaps, chosen).collect()}
            others = {s: {u for t, u in rows if t == s} for s in {1, 2, 3} - set(chosen)}
            assert added == {s: (len(own), len(own - users)) for s, own in others.items()}


def test_no_members_reach_nobody(spark, tables_dir):
    none = audience.segment_bitmaps(tables.memberships(spark, tables_dir).limit(0))
    assert audience.reach(none, [1]).first().total == 0
    assert audience.added_reach(none, [1]).isEmpty()
