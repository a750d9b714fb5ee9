"""The registry merge: several keys, repeats, missing names, and sources that are ambiguous."""

import pytest

from strata.operators.merge import merge_by_keys
from strata.plans import rankings

RANKED = ("Institution_Name string, RANK_2025 string, RANK_2024 string, Location string, SIZE string, "
          "Academic_Reputation_Score double, Employer_Reputation_Score double, Overall_Score double")
ENTRIES = "response_id long, position int, country string, Institution_Name_API string, domain string, web_page string"


def test_registry_merge(spark):
    ranked = spark.createDataFrame(
        [("A", "1", "2", "Poland", "L", 1.0, 2.0, 3.0), ("A", "9", None, "Poland", "S", None, None, None),
         ("A", "3", "3", "Spain", "M", 4.0, 4.0, 4.0), ("a", "4", "4", "Poland", "M", 4.0, 4.0, 4.0),
         (None, "5", "5", "Poland", "M", 5.0, 5.0, 5.0), ("C", "6", "6", None, "M", 6.0, 6.0, 6.0)], RANKED)
    entries = spark.createDataFrame(
        [(2, 0, "Poland", "A", "late.pl", "w"), (1, 4, "Poland", "A", "a.pl", None), (1, 5, "Poland", "A", "x.pl", "w"),
         (1, 0, "Poland", None, "n.pl", "w"), (1, 1, "Poland", None, "n.pl", "w"), (3, 0, "Poland", "C", "c.pl", "w")], ENTRIES)
    merged = rankings.merge_registry(ranked, rankings.one_entry_per_name(entries)).collect()
    assert sorted(map(str, merged)) == sorted(map(str, [
        *[r for r in spark.createDataFrame(
            [("A", "1", "2", "Poland", "L", 1.0, 2.0, 3.0, "a.pl", None), ("A", "9", None, "Poland", "S", None, None, None, "a.pl", None),
             ("A", "3", "3", "Spain", "M", 4.0, 4.0, 4.0, None, None), ("a", "4", "4", "Poland", "M", 4.0, 4.0, 4.0, None, None),
             (None, "5", "5", "Poland", "M", 5.0, 5.0, 5.0, None, None), ("C", "6", "6", None, "M", 6.0, 6.0, 6.0, None, None),
             (None, None, None, "Poland", None, None, None, None, "n.pl", "w"),
             (None, None, None, "Poland", None, None, None, None, "n.pl", "w"),
             ("C", None, None, "Poland", None, None, None, None, "c.pl", "w")],
            RANKED + ", domain string, web_page string").collect()]]))


def test_merge_fails_while_writing_if_two_rows_meet_one(spark):
    target = spark.createDataFrame([("a", 1, 0), ("b", 1, 0)], "k string, part int, v int")
    twice = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("c", 1, 6), ("c", 1, 7)], "k string, p int, v int")
    rules = {"on": {"k": "k", "part": "p"}, "update_set": {"v": "s.v"}, "insert_values": {"k": "s.k", "v": "s.v"}}
    with pytest.raises(Exception, match="several source rows match"):
        merge_by_keys(target, twice, **rules).collect()
    # Rows that the predicate keeps from matching are no targets, and repeats without a target are inserted.
    merged = merge_by_keys(target, twice, **rules, target_match="t.k = 'b'").collect()
    assert sorted(map(str, merged)) == sorted(f"Row(k={k!r}, part={p}, v={v})" for k, p, v in
                                              [("a", 1, 0), ("b", 1, 0), ("a", None, 5), ("a", None, 5), ("c", None, 6), ("c", None, 7)])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_registry_keeps_every_row(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    ranked = rankings.ranking_csv_scan_query(spark, root).count()
    entries = rankings.one_entry_per_name(rankings.directory_flatten_query(spark, root))
    registry = rankings.registry_merge_query(spark, root)
    pairs = entries.join(rankings.ranking_csv_scan_query(spark, root).selectExpr(
        "Institution_Name as Institution_Name_API", "Location as country"), ["Institution_Name_API", "country"], "left_anti")
    assert registry.count() == ranked + pairs.count()
    assert registry.filter("domain is not null and RANK_2025 is not null").count() > 0
