"""Test JSON decoding against Python's parser using synthetic bodies, many of them malformed."""

import json
from datetime import date

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteyield.functions import payloads
from siteyield.operators.responses import with_decoded_fields
from siteyield.operators.visitors import decode_responses
from siteyield.session import create_small_df
from tests.comparing import collect_rows

DAY = "2024-01-15"
INVALID = object()

EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "{}",
        "[]",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'results':[]}",
    ),
    *(
        '{"results":[],}',
        '{"a":NaN}',
        '{"results":1,"results":[]}',
        '{"Results":1}',
        "\ufeff{}",
    ),
    *(
        '[{"domain":"a"}] x',
        '[{"domain":1,"domain":"\\u00e9"}]',
        '[{"domain":"a\tb"}]',
        '"[]"',
    ),
    *(
        f'{{"results":[{{"date":"{DAY}","visitors":{number}}}]}}{suffix}'
        for number in (
            "1.0",
            "1e2",
            "-0",
            "01",
            "1" * 18,
            2**63 - 1,
            2**63,
            -(2**63),
            "1" * 50,
        )
        for suffix in ("", "\n", "}")
    ),
    json.dumps(
        {"results": [{"date": DAY, "visitors": 1}] * 20_000}, separators=(",", ":")
    ),
]

scalars = (
    st.none() | st.booleans() | st.integers() | st.floats(-9, 9) | st.text(max_size=3)
)
json_values = (
    scalars | st.lists(scalars, max_size=1) | st.dictionaries(st.just("a"), scalars)
)
days = st.sampled_from([DAY, "2024-01-14", f"{DAY} 09:00:00"])
items = st.fixed_dictionaries({"date": days, "visitors": st.integers(0, 10**6)})
malformed_items = st.fixed_dictionaries(
    {}, optional={"date": days | json_values, "visitors": json_values}
)
sites = st.fixed_dictionaries({"domain": st.text(max_size=3) | json_values})
documents = st.one_of(
    st.fixed_dictionaries({"results": st.lists(items, max_size=3)}),
    st.fixed_dictionaries({"results": st.lists(items | malformed_items, max_size=3)}),
    st.fixed_dictionaries(
        {"results": st.lists(items | json_values, max_size=3) | json_values}
    ),
    st.lists(sites | json_values, max_size=2),
    json_values,
)
valid_json_bodies = st.builds(
    json.dumps, documents, separators=st.sampled_from([(",", ":"), (" ,\n", ": ")])
)
bodies = st.lists(
    valid_json_bodies | valid_json_bodies.map(lambda body: body[:-1]),
    min_size=100,
    max_size=100,
)


def parse(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def is_int64(value):
    return type(value) is int and -(2**63) <= value < 2**63


def extract_results(document):
    results = document.get("results", []) if isinstance(document, dict) else None
    if isinstance(results, list):
        return [item if isinstance(item, dict) else {} for item in results]
    return None


def expected_verdict(document):
    if document is INVALID:
        return "bad_json"
    results = extract_results(document)
    matches_schema = results is not None and all(
        isinstance(item.get("date"), str) and is_int64(item.get("visitors"))
        for item in results
    )
    return "good" if matches_schema else "bad_shape"


def expected_day_count(document):
    if (results := extract_results(document)) is None:
        return None
    for item in results:
        if "date" not in item:
            return None
        if item["date"] == DAY:
            return item["visitors"] if is_int64(item.get("visitors")) else None
    return 0


def expected_domains(document):
    if not isinstance(document, list):
        return None
    domains = [
        site.get("domain") if isinstance(site, dict) else None for site in document
    ]
    return domains if all(isinstance(domain, str) for domain in domains) else None


@settings(max_examples=8)
@given(bodies=bodies)
@example(bodies=EDGE_CASE_BODIES)
def test_decoding_matches_strict_json_parser(spark, bodies):
    responses_df = create_small_df(
        spark, [(200, body) for body in bodies], "http_status int, body string"
    )
    domains = payloads.decode_site_list(F.col("http_status"), F.col("body")).alias(
        "domains"
    )
    decoded_df = with_decoded_fields(decode_responses(responses_df), F.struct(domains))
    visitor_count = payloads.visitors_on_day(
        F.col("items"), F.lit(date.fromisoformat(DAY))
    )
    for body, *actual in collect_rows(
        decoded_df.select("body", "verdict", visitor_count, "domains")
    ):
        oracles = (expected_verdict, expected_day_count, expected_domains)
        assert actual == [oracle(parse(body)) for oracle in oracles], body


def test_json_whitespace_does_not_affect_decoded_items(spark):
    results = [
        {"date": DAY, "visitors": 3, "pageviews": 9, "bounce_rate": 33.3},
        {"date": DAY, "visitors": 4, "pageviews": 0, "bounce_rate": None},
        {"date": "", "visitors": 0},
    ]
    json_bodies = [
        json.dumps({"results": results}, separators=s)
        for s in [(",", ":"), (", ", ": ")]
    ]
    responses_df = create_small_df(
        spark, [(200, body) for body in json_bodies], "http_status int, body string"
    )
    items_df = (
        decode_responses(responses_df).select(F.inline("items")).drop("lacks_date")
    )
    assert collect_rows(items_df) == 2 * [
        (DAY, 3, 9, 33.3),
        (DAY, 4, 0, None),
        ("", 0, None, None),
    ]


def test_visitor_sum_returns_null_on_overflow(spark):
    body = json.dumps({"results": [{"date": DAY, "visitors": 2**63 - 1}] * 2})
    decoded_df = decode_responses(
        create_small_df(spark, [(200, body)], "http_status int, body string")
    )
    assert collect_rows(
        decoded_df.select(payloads.visitors_in_period(F.col("items")))
    ) == [(None,)]
