"""Every message of a parsed topic is either parsed or quarantined, once."""

from pyspark.sql import functions as F

from clickweave.plans import messages as plans
from clickweave.sources.files import read_table
from clickweave.sources.messages import topic_values


def test_quarantine_accounts_for_every_message(spark, tables):
    envelopes = read_table(spark, tables, "messages")
    bad = plans.rejected_messages(envelopes)
    bad_counts = dict(bad.groupBy("topic").count().collect())
    good = {
        "course_clicks": plans.course_clicks_clean(spark, tables).count(),
        "pageviews": plans.pageviews_clean(spark, tables).count(),
        "people_json": plans.people_json_documents(spark, tables).count(),
    }
    totals = dict(envelopes.groupBy("topic").count().collect())
    for topic, n_good in good.items():
        assert n_good + bad_counts.get(topic, 0) == totals[topic], topic
    people = topic_values(envelopes, "people")
    short = people.where(F.col("value").isNull() | (F.size(F.split("value", ":", -1)) < 3)).count()
    assert bad_counts.get("people", 0) == short
    assert set(bad_counts) <= set(plans.QUARANTINE_PARSERS)
    assert bad.where(F.col("error").isNull()).count() == 0
