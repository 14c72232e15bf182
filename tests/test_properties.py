"""Property-based tests for round trips and agreement with the standard library's parsers.

All input is synthetic, and much of it is deliberately malformed. Each Hypothesis example is a
batch of inputs, because every example triggers a Spark job.
"""

import csv
import io
import json
from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.sources import alerts, delimited, price_feed
from tests import brute_force
from tests.awkward import make_price_file
from tests.support import make_df, collect_sorted_tuples

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

EDGE_CASE_TEXT = st.text(',;"\\ \t\r\n{}[7é😀', max_size=6)


def many(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=80, unique=True)


def text_mutations(text, insertions):
    """Return a strategy that inserts, deletes or replaces characters at one offset in ``text``."""
    return st.builds(
        lambda offset, length, insertion: text[:offset]
        + insertion
        + text[offset + length :],
        st.integers(0, len(text)),
        st.sampled_from([0, 0, 1, 6, len(text)]),
        st.sampled_from(["", *insertions]),
    )


@few_examples
@given(rows=many(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT)))
def test_csv_write_parse_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *rows])
    files_df = make_df(spark, "file_bytes binary", [(buffer.getvalue().encode(),)])
    records_df = delimited.parse_named_records(
        files_df, ",", {"a": ["a"], "b": ["b"]}, multiline=True
    )
    assert [
        (a or "", b or "")
        for _, a, b in collect_sorted_tuples(records_df, "position", "a", "b")
    ] == rows


TIMESTAMPS = st.datetimes(
    datetime(1970, 1, 1), datetime(2096, 1, 1), timezones=st.just(UTC)
)


@few_examples
@given(
    reports=many(st.tuples(TIMESTAMPS, EDGE_CASE_TEXT.filter(len), st.integers(1, 5)))
)
def test_alert_encode_decode_round_trip(spark, reports):
    reports_df = make_df(
        spark, "event_time timestamp, city string, severity int", reports
    )
    messages_df = reports_df.select(
        alerts.encode_alert(*map(F.col, reports_df.columns)).alias("payload")
    )
    assert collect_sorted_tuples(
        alerts.decode_valid_alerts(messages_df), *reports_df.columns
    ) == sorted(reports)


MESSAGE = '{"timestamp": 1.5, "city": "Brie", "severity": 3}'


@few_examples
@given(payloads=many(text_mutations(MESSAGE, [*"{}[],:'\"\\ 0", '"x": {},', MESSAGE])))
def test_message_is_malformed_unless_it_is_a_single_json_object(spark, payloads):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    decoded_df = alerts.decode_messages(make_df(spark, "payload string", zip(payloads)))
    for payload, status in collect_sorted_tuples(decoded_df, "payload", "status"):
        assert (status != "malformed") == is_json_object(payload), payload


FEED = make_price_file(("75001", "1.8"), ("13", "2"))
MARKUP = [
    *'<>&"xP',
    "<!-- c -->",
    "<pdv/>",
    "</pdv>",
    "<a>",
    '<prix valeur="3"/>',
    FEED,
]


@few_examples
@given(texts=many(text_mutations(FEED, MARKUP)))
def test_price_file_audit_matches_strict_xml_parser(spark, texts):
    audit_df = price_feed.audit_files(
        make_df(spark, "xml_text string", zip(texts)), piece_chars=20
    )
    for text, *audit_result in collect_sorted_tuples(audit_df):
        assert tuple(audit_result) == brute_force.audit_price_file(text), text
