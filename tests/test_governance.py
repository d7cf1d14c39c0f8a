import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from metaloom.operators import governance as gov
from metaloom.schemas import CATALOG_ASSETS, CATALOG_USERS, RECIPIENT_ROUTES

AS_OF = 1706745600000
DAY = 86_400_000
CUTOFF = AS_OF - 30 * DAY


def assets(spark, rows):
    """rows: (guid, type, qualified_name, description, user_description, owners, update_time)."""
    full = [(g, t, q, f"n{g}", d, u, o, 0, ut, None, None, None) for g, t, q, d, u, o, ut in rows]
    return spark.createDataFrame(full, CATALOG_ASSETS)


def test_stale_boundaries(spark):
    df = assets(spark, [
        ("null", "Table", "q1", None, None, None, None),
        ("zero", "Table", "q2", None, None, None, 0),
        ("cutoff", "Table", "q3", None, None, None, CUTOFF),
        ("justbefore", "Table", "q4", None, None, None, CUTOFF - 1),
        ("future", "Table", "q5", None, None, None, AS_OF + DAY),
        ("view", "View", "q6", None, None, None, 1),
        ("old", "Table", "q7", None, None, None, AS_OF - 400 * DAY),
    ])
    got = {r["guid"]: (r["days_stale"], r["stale_since"])
           for r in gov.stale_tables(gov.table_assets(df), AS_OF, 30).collect()}
    assert got == {"justbefore": (30, "2024-01-02T00:00:00Z"),
                   "old": (400, "2024-01-02T00:00:00Z")}


def test_threshold_zero_and_invalid(spark):
    df = gov.table_assets(assets(spark, [("a", "Table", "q", None, None, None, AS_OF - 1)]))
    assert [r["days_stale"] for r in gov.stale_tables(df, AS_OF, 0).collect()] == [0]
    try:
        gov.stale_tables(df, AS_OF, -1)
        raise AssertionError("negative threshold accepted")
    except ValueError:
        pass


def test_announcement_message_names_the_update(spark):
    df = assets(spark, [("a", "Table", "q", None, None, None, 1700000000123)])
    notice = gov.stale_announcements(gov.stale_tables(gov.table_assets(df), AS_OF, 30), AS_OF).first()
    assert notice["announcement_type"] == "WARNING"
    assert notice["announcement_title"] == "Stale Data Detected"
    assert notice["announcement_message"] == (
        "This table contains stale data. Last updated: 2023-11-14T22:13:20Z. "
        "Data freshness check performed on 2024-02-01T00:00:00Z.")


def test_upsert_tags_all_sharing_a_name_and_keeps_others(spark):
    df = assets(spark, [("a", "Table", "q", None, None, None, 1), ("b", "Table", "q", None, None, None, 1),
                        ("c", "View", "r", None, None, None, 1)])
    df = df.withColumn("announcement_type", F.when(F.col("guid") == "c", "INFORMATION"))
    notices = spark.createDataFrame(
        [("q", "WARNING", "T", "M"), ("missing", "WARNING", "T", "M")],
        "qualified_name string, announcement_type string, announcement_title string, "
        "announcement_message string")
    snapshot, outcomes = gov.upsert_announcements(df, notices)
    assert {r["qualified_name"]: r["outcome"] for r in outcomes.collect()} == {
        "q": "tagged", "missing": "failed"}
    snap = {r["guid"]: r["announcement_type"] for r in snapshot.collect()}
    assert snap == {"a": "WARNING", "b": "WARNING", "c": "INFORMATION"}


def test_owned_assets_distinct_owners_and_types(spark):
    df = assets(spark, [("a", "Table", "q1", None, None, ["u1", "u1", None, "u2"], 1),
                        ("b", "Column", "q2", None, None, ["u1"], 1),
                        ("c", "View", "q3", None, None, None, 1),
                        ("d", "Database", "q4", None, None, [], 1)])
    got = sorted((r["owner"], r["guid"]) for r in gov.owned_assets(df).collect())
    assert got == [("u1", "a"), ("u2", "a")]
    assert [r["guid"] for r in gov.owned_assets(df, "u2").collect()] == ["a"]


def test_missing_descriptions_blank_rules(spark):
    rows = [("a", None, None), ("b", " \t\n", " "), ("c", "", "\u001c"), ("d", "x", None),
            ("e", None, "<p></p>")]
    df = assets(spark, [(g, "Table", g, d, u, ["o"], 1) for g, d, u in rows])
    assert sorted(r["guid"] for r in gov.missing_descriptions(gov.owned_assets(df)).collect()) == [
        "a", "b", "c"]


def test_limit_per_owner_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        owner = "hot" if i % 3 else f"o{i % 7}"
        rows.append((owner, f"g{i:04d}", f"q{rnd.randint(0, 60):03d}"))
    rows.append(("hot", "dup", "q000"))
    rows.append(("hot", "dup", "q000"))  # a repeated row
    owned = spark.createDataFrame(rows, "owner string, guid string, qualified_name string")
    for n in (0, 1, 5, 50):
        got = sorted(tuple(r) for r in gov.limit_per_owner(owned, n, salt_buckets=4).collect())
        w = Window.partitionBy("owner").orderBy("qualified_name", "guid")
        brute = owned.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n).drop("r")
        assert got == sorted(tuple(r) for r in brute.collect())


def test_owner_digest_greeting_fallbacks(spark):
    # Users and names below are made up for the test.
    findings = spark.createDataFrame(
        [("u1", "a"), ("u1", "b"), ("u2", "c"), ("ghost", "d")], "owner string, guid string")
    users = spark.createDataFrame(
        [("u1", None, "  Ana", "Lee"), ("u2", None, None, None)], CATALOG_USERS)
    got = {r["owner"]: (r["asset_count"], r["greeting_name"], r["header"])
           for r in gov.owner_digest(findings, users).collect()}
    assert got["u1"][:2] == (2, "Ana Lee")
    assert got["u1"][2] == ("Hello Ana Lee! \U0001F44B\n\nI noticed that 2 of your assets are "
                            "missing a description.")
    assert got["u2"][:2] == (1, "u2")
    assert got["ghost"][:2] == (1, "ghost")


def test_fan_out_and_outbox(spark):
    # Addresses below are made up for the test.
    routes = spark.createDataFrame(
        [("a", " x@e.test, y@e.test,, x@e.test ,"), ("b", " , "), ("c", None), ("d", "")],
        RECIPIENT_ROUTES)
    got = sorted((r["owner"], r["position"], r["recipient"], r["rejected"])
                 for r in gov.fan_out_recipients(routes).collect())
    assert got == [("a", 1, "x@e.test", False), ("a", 2, "y@e.test", False),
                   ("a", 3, "x@e.test", False), ("b", None, None, True),
                   ("c", None, None, True), ("d", None, None, True)]
    digests = spark.createDataFrame([("a", 3, "A"), ("b", 1, "B"), ("z", 2, "Z")],
                                    "owner string, asset_count long, greeting_name string")
    out = sorted((r["owner"], r["recipient"], r["rejected"])
                 for r in gov.reminder_outbox(digests, routes).collect())
    assert ("z", None, True) in out and ("b", None, True) in out
    assert [o for o in out if o[0] == "a"] == [("a", "x@e.test", False), ("a", "y@e.test", False)]


def test_user_directory_order_and_limit(spark):
    users = spark.createDataFrame(
        [("z", None, None, None), ("b", None, "Ann", "Z"), ("a", None, "Ann", None),
         ("c", None, "Bob", "  ")], CATALOG_USERS)
    got = [(r["username"], r["display_name"]) for r in gov.user_directory(users, 3).collect()]
    assert got == [("a", "Ann"), ("b", "Ann Z"), ("c", "Bob")]


def test_owner_governance_summary(spark):
    df = assets(spark, [("a", "Table", "q1", None, None, ["u1", "u1"], 1),
                        ("b", "Column", "q2", None, None, ["u1"], 1),
                        ("c", "View", "q3", "doc", None, ["u1", "u2"], 1)])
    got = {r["owner"]: (r["owned_assets"], r["undocumented"], r["stale_tables"])
           for r in gov.owner_governance_summary(df, AS_OF, 30).collect()}
    assert got == {"u1": (3, 1, 1), "u2": (1, 0, 0)}
