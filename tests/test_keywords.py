"""Keywords that reach their conversions only with uploaded leads, by hand."""

import datetime as dt

from leadlens import schemas
from leadlens.operators.keywords import signal_lift


def test_leads_lift_a_keyword_over_the_threshold(spark):
    april, march = dt.datetime(2017, 4, 5), dt.datetime(2017, 3, 5)

    def table(schema, *rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    clicks = [{"gclid": "g1", "keyword": "bag"}] * 2 + [{"gclid": "g2", "keyword": None}, {"gclid": "g3", "keyword": "mug"}]
    native = [("g1", april), ("g1", april), ("g1", march), ("g2", april), (None, april), ("unknown", april)]
    conversions = [{"conversion_id": i, "gclid": g, "conversion_time": t} for i, (g, t) in enumerate(native)]
    attached = spark.createDataFrame(
        [("g1", "gclid"), ("g3", "gclid"), ("g2", "hashed_email")], "identifier string, id_type string"
    )
    found = signal_lift(
        table(schemas.AD_CONVERSIONS, *conversions), attached, table(schemas.AD_CLICKS, *clicks), dt.date(2017, 4, 1), 3
    )
    assert {tuple(r) for r in found.collect()} == {
        ("bag", 2, 1, 3, False, True),
        (None, 1, 0, 1, False, False),
        ("mug", 0, 1, 1, False, False),
    }
