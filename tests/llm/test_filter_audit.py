"""Filter interaction against SQL that judges every document in every order."""

import os
from math import factorial

from agebook.checks import compare
from agebook.llm import filter_audit


def test_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sql = open(os.path.join(os.path.dirname(filter_audit.__file__), "document_filters.sql")).read()
    ok, message = compare(filter_audit.document_filters(spark, folder), sql, folder)
    assert ok, message


def test_masks():
    prose = " ".join(f"word{k}" for k in range(60))
    assert filter_audit.text_mask(prose) == 0
    assert filter_audit.text_mask(None) == filter_audit.text_mask("") == 1
    assert filter_audit.text_mask("same " * 60) == 2
    assert filter_audit.text_mask("X" * 30 + prose) == 4
    assert filter_audit.text_mask(prose + "|") == 8
    assert filter_audit.text_mask("a b " * 60) == 2  # a no-break space is part of a word


def test_long_texts_are_read_in_parts(monkeypatch):
    text = b" one two\tthree one  fourteen five six" * 9 + b" end"
    whole = filter_audit._distinct_words(text)
    for size in (1, 3, 7, 50):
        monkeypatch.setattr(filter_audit, "AT_ONCE", size)
        assert filter_audit._distinct_words(text) == whole == (64, 7)
        assert filter_audit._distinct_words(text + b" ") == whole


def test_odd_tables(spark):
    rows = [(1, None, None, "x"), (2, "", None, "x"), (2, "", None, "x"), (3, "w " * 3_000_000, "s", "x"), (None, "w " * 3_000_000, "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(docs, labels).collect()}
    assert len(got) == 2 * factorial(5) * 5
    assert (got["", "EABCD", 1].removed, got["", "EABCD", 2].removed, got["", "AEBCD", 2].redundant) == (2, 1, 2)
    assert (got["s", "BACDE", 1].removed, got["s", "BACDE", 1].good_lost, got["s", "BACDE", 1].toxic_lost) == (2, 1, 1)
    assert got["s", "ABCDE", 5].kept == 0 and got["s", "ABCDE", 5].shapley == 0
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
