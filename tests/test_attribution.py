"""Purchase paths by hand, and running sums over groups larger than a range."""

from itertools import accumulate

from sessions import frame, session

from leadlens.config import APRIL_2017
from leadlens.operators.attribution import channel_attribution
from leadlens.operators.ranking import with_positions, with_running_totals

DAY = 86_400


def test_running_totals_across_ranges(spark):
    groups = {"a": 3, "b": 400, "c": 1, "d": 90}
    rows = [(g, i, (i * 7) % 11 - 3) for g, n in groups.items() for i in range(n)]
    ordered = with_positions(spark.createDataFrame(rows, "g string, i int, v int"), ["g", "i"], ranges=7, keep_range=True)
    found = {(r.g, r.i): r.total for r in with_running_totals(ordered, "g", {"total": "v"}).collect()}
    for g in groups:
        sums = accumulate(v for name, _, v in rows if name == g)
        assert [found[g, i] for i in range(groups[g])] == list(sums)


def test_a_purchase_is_credited_along_the_path_of_a_person(spark):
    rows = [
        session("phone", 1, start=0, source="early"),
        session("phone", 2, start=DAY, source="ad"),
        session("laptop", 3, start=5 * DAY, source="mail", transactions=2, revenue=6_000_000),
        session("laptop", 4, start=15 * DAY, source="direct", transactions=1, revenue=3_000_000),
        session("laptop", 5, start=16 * DAY, source="later"),
        session("other", 6, start=5 * DAY, source="unrelated"),
    ]
    people = spark.createDataFrame([("phone", "laptop"), ("laptop", "laptop")], "fullVisitorId string, person_id string")
    for table in (rows, rows + rows):
        found = channel_attribution(frame(spark, table), people, APRIL_2017).collect()
        assert {r.source: (r.first_touch, r.last_touch, round(r.shared, 9), round(r.shared_revenue_usd, 9)) for r in found} == {
            "early": (2, 0, round(2 / 3, 9), 2.0),
            "ad": (1, 0, 1.0, 3.0),
            "mail": (0, 2, 1.0, 3.0),
            "direct": (0, 1, round(1 / 3, 9), 1.0),
        }
