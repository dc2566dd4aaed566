"""Publishing changes only: the log always gives the whole current collection."""

from shopfold.plans import views
from shopfold.sources.publication import publish_changes, read_publication

SCHEMA = "user_id long, name string, scores map<string,double>, items array<long>, update_day string"


def state(df):
    return {r.user_id: (r.name, r.scores, r["items"]) for r in df.collect()}


def test_only_changed_documents_are_written(spark, tmp_path):
    target = str(tmp_path / "people")
    days = [
        [(1, "a", {"x": 1.0, "y": 2.0}, [1, 2], "1"), (2, None, None, None, "1"), (3, "c", {}, [], "1")],
        # 1: other order of the map and another day; 2: null is now empty; 3: gone; 4: new
        [(1, "a", {"y": 2.0, "x": 1.0}, [1, 2], "2"), (2, "", None, None, "2"), (4, "d", {"z": None}, [3], "2")],
        [(1, "a", {"x": 1.0, "y": 2.0}, [2, 1], "3"), (2, "", None, None, "3"), (3, "c", {}, [], "3"), (4, "d", {"z": 0.0}, [3], "3")],
        [],
    ]
    expected = [
        {1: "insert", 2: "insert", 3: "insert"},
        {2: "update", 3: "delete", 4: "insert"},
        {1: "update", 3: "insert", 4: "update"},
        {1: "delete", 2: "delete", 3: "delete", 4: "delete"},
    ]
    for rows, changes in zip(days, expected):
        new = spark.createDataFrame(rows, SCHEMA)
        found = publish_changes(new, target).collect()
        assert {r.user_id: r.change for r in found} == changes
        assert all(r.name is None and r.update_day is None for r in found if r.change == "delete")
        assert state(read_publication(spark, target, new.schema)) == state(new)
        assert publish_changes(new, target).collect() == []


def test_profile_changes_of_a_day_lead_to_the_new_state(spark, odd_dir, tmp_path):
    before, after = (views.unified_profile(spark, odd_dir, day).checkpoint() for day in ("2023-10-31", "2023-11-01"))
    target = str(tmp_path / "profiles")
    publish_changes(before, target)
    changes = {r.user_id: r.change for r in publish_changes(after, target).collect()}
    old, new = ({r.user_id: r.asDict() | {"update_day": None} for r in df.collect()} for df in (before, after))
    expected = {user: "delete" for user in old.keys() - new.keys()} | {user: "insert" for user in new.keys() - old.keys()}
    expected |= {user: "update" for user in old.keys() & new.keys() if repr(old[user]) != repr(new[user])}
    assert changes == expected and {"update", "delete"} <= set(changes.values()) and len(changes) < len(new)
    published = {r.user_id: r.asDict() | {"update_day": None} for r in read_publication(spark, target, after.schema).collect()}
    assert published == new
