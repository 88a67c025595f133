"""Matching customers on small tables. All people, numbers and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from payaudit import contract as C
from payaudit.plans import duplicates as D


def _customers(spark, rows):
    full = [(k, first, last, None, phone, address, None, birth and dt.date.fromisoformat(birth), "Active") for k, first, last, phone, address, birth in rows]
    return spark.createDataFrame(full, C.CUSTOMER.schema)


def test_marks_are_removed_in_both_unicode_forms(spark):
    row = spark.createDataFrame([("Nguyễn Đức", "Nguyễn", None)], "a string, b string, c string").select(*map(D.without_marks, "abc")).first()
    assert tuple(row) == ("Nguyen Duc", "Nguyen", None)


def test_misspelt_and_missing_values_do_not_hide_a_person(spark):
    people = [(k, f"Văn {'abcdefghij'[k % 10] * 3}{'klmnopqrst'[k // 10] * 2}", "Lê", f"09{k * 7919 % 10**8:08d}", f"{k} Phố Hoa {k}, Phường {k % 7}", f"19{50 + k % 40}-03-{1 + k % 28:02d}")
              for k in range(100)]
    again = [(200, "Van aaakX", "Le", people[0][3], None, "1950-03-09"),         # letter, address and day
             (201, "Van bbbkk", "Xe", None, people[1][4], "1951-03-20"),         # letter, phone and day
             (202, "Van ccckk", "Le", "0900015839", None, people[2][5]),         # phone off by one digit
             (203, "An", "Tran", people[3][3], "9 Hai", "2001-01-01"),           # a new owner of the number
             (204, None, None, None, None, None), (205, None, None, None, None, None)]
    found = {tuple(r) for r in D.match_duplicate_customers(_customers(spark, people + again)).collect()}
    assert found == {(0, 200), (1, 201), (2, 202)}
    assert D.match_duplicate_customers(_customers(spark, [])).count() == 0


def test_many_copies_make_one_pair_each(spark):
    rows = [(k, "Test", "User", "0900000000", "1 Test", "2000-01-01") for k in range(1, 400)]
    found = {tuple(r) for r in D.match_duplicate_customers(_customers(spark, rows)).collect()}
    assert found == {(1, k) for k in range(2, 400)}


def test_chances_separate_the_two_kinds_of_pairs():
    patterns = np.array([[3, 3], [2, 3], [1, 3], [1, 1], [0, 3]])
    chances = D.match_chances(patterns, np.array([500, 300, 40, 900, 5]))
    assert chances[:2].min() > 0.9 and chances[3] < 0.01


def test_records_that_share_no_key_are_not_moved_to_be_paired(spark):
    rows = [(k, f"Name {k}", "User", f"09{k:08d}", f"{k} Test", "2000-01-01") for k in range(5)]
    pairs = D.compared_pairs(D._comparable(_customers(spark, rows)))
    assert "LeftOuter" not in pairs._jdf.queryExecution().optimizedPlan().toString()
