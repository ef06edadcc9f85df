from sessions import session, frame

from leadlens.plans.validation import top_engaged_non_buyers_of


def test_most_pageviews_first_then_sessions_without_buyers(spark):
    rows = [
        session("a", 1, pageviews=9, seconds=90),
        session("b", 1, pageviews=4, seconds=30),
        session("b", 2, pageviews=5, seconds=60),
        session("c", 1, pageviews=50, transactions=1),
        session("d", 1, pageviews=1),
    ]
    top = top_engaged_non_buyers_of(frame(spark, rows), k=2).collect()
    found = [(r.fullVisitorId, r.session_count, r.total_pageviews, r.minutes_on_site) for r in top]
    assert sorted(found) == [("a", 1, 9, 1.5), ("b", 2, 9, 1.5)]
