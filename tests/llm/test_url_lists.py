from datetime import datetime

from fairvalue.llm.url_lists import listed_captures

DAY = lambda n: datetime(2024, 1, n)


def test_captures_meet_the_entries_in_force(spark):
    entries = spark.createDataFrame(
        [("bad", "Example.com", "add", DAY(5)), ("bad", "example.com", "add", DAY(7)), ("bad", "example.com/", "remove", DAY(10)),
         ("bad", "example.com", "add", DAY(20)), ("spam", "a.example.com/x/y", "add", DAY(1)), ("spam", "com.au", "remove", DAY(1)),
         ("spam", "both.net", "add", DAY(3)), ("spam", "both.net", "remove", DAY(3)), (None, "example.com", "add", DAY(1)),
         ("bad", None, "add", DAY(1))], "list string, pattern string, action string, entry_date timestamp")
    captures = [("http://example.com/", DAY(4), []), ("http://example.com", DAY(5), ["bad"]), ("https://u:p@www.EXAMPLE.com:80/q?x#y", DAY(9), ["bad"]),
                ("http://example.com/", DAY(10), []), ("http://a.example.com/x//y/z?q", DAY(21), ["bad", "spam"]),
                ("http://a.example.com/x/yy", DAY(2), []), ("http://notexample.com/", DAY(6), []), ("http://both.net", DAY(4), []),
                ("http://x.com.au", DAY(4), []), (None, DAY(6), []), ("http://example.com", None, []), ("", DAY(6), []),
                ("http://example.com", DAY(5), ["bad"]), ("http://a.example.com" + "/x" * 5000, DAY(2), [])]
    frame = spark.createDataFrame([(i, u, t, "?") for i, (u, t, _) in enumerate(captures)],
                                  "pattern int, url string, fetched_at timestamp, valid_to string")
    got = listed_captures(frame, entries)
    assert [(r.lists, r.listed) for r in got.orderBy("pattern").collect()] == [(x, bool(x)) for *_, x in captures]
    assert listed_captures(frame, entries.limit(0)).filter("listed").count() == 0
    assert listed_captures(frame.limit(0), entries).count() == 0
    assert "Python" not in got._jdf.queryExecution().toString()
