"""Results do not depend on the session time zone: days, hours and labels are UTC."""

import collections

from marketlake.plans import feed, records, ticks


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_results_are_the_same_in_another_session_zone(spark, sf01):
    jobs = [ticks.daily_close_from_ticks, ticks.tick_bars_1m, feed.feed_delay_hourly, feed.typed_ticks,
            ticks.feed_products_daily, records.entity_history]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results[zone] = [_rows(job(spark, sf01)) for job in jobs]
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    for job, a, b in zip(jobs, results["UTC"], results["America/New_York"]):
        assert a == b, job.__name__
