"""Property tests on generated inputs, each example evaluated in one Spark job."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescope.functions.lists import parse_list
from salescope.operators import profile
from tests.listref import parse_list_reference

LABEL = st.text(alphabet=st.sampled_from(list("AbcXyz -&'é物")), min_size=0, max_size=8)


@st.composite
def list_text(draw):
    items = draw(st.lists(st.one_of(LABEL, st.none()), max_size=5))
    style = draw(st.sampled_from(["python", "json", "tuple", "bare", "unquoted", "joined", "padded"]))
    if style == "python":
        return repr(items)
    if style == "json":
        return json.dumps(items, ensure_ascii=draw(st.booleans()))
    if style == "tuple":
        return repr(tuple(items))
    texts = [i for i in items if i is not None and "'" not in i and '"' not in i and "," not in i]
    if style == "bare":
        return ", ".join(repr(t) for t in texts) + ("," if len(texts) == 1 else "")
    if style == "unquoted":
        return "[" + ", ".join(texts) + "]"
    if style == "joined":
        return ", ".join(texts)
    return "  " + repr(items) + " "


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(list_text(), st.none()), min_size=1, max_size=60))
def test_parse_list_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_list("t").alias("p")).collect()]
    for text, parsed in zip(texts, got):
        assert parsed == parse_list_reference(text), text


def _reference_bins(values, bins):
    xs = [v for v in values if v is not None and not math.isnan(v)]
    if not xs:
        return []
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts = [0] * bins
    for x in xs:
        counts[min(math.floor((x - lo) * bins / (hi - lo)), bins - 1)] += 1
    return counts


NUMBER = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False), st.integers(-50, 50).map(float))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(NUMBER, min_size=0, max_size=80), bins=st.integers(1, 12))
def test_histogram_matches_reference(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values] or [(None,)], "price double")
    rows = profile.histograms(df, {"price": bins}).orderBy("bin").collect()
    want = _reference_bins(values, bins)
    assert [r["count"] for r in rows] == want
    if want:
        assert sum(r["count"] for r in rows) == sum(1 for v in values if v is not None and not math.isnan(v))


TS_VALUES = st.one_of(
    st.none(), st.just(""), st.just(0), st.integers(1_600_000_000_000, 1_800_000_000_000),
    st.sampled_from(["2025-03-31T10:00:00Z", "2025-03-31 10:00:00", "2025-03-31T10:00:00+02:00",
                     "2025-03-31T10:00:00.250Z", "2025-02-30T10:00:00Z", "soon", "31/03/2025 10:00",
                     "2025-03-31T10:00Z", "2025-03-31T10:00:00-0530", "2025-03-31"]),
    st.booleans(),
)
QTY_VALUES = st.one_of(st.none(), st.integers(0, 5), st.sampled_from([2.5, 2.0, "2", "two", " 3", True]))
PRICE_VALUES = st.one_of(st.none(), st.floats(0, 100, allow_nan=False), st.sampled_from(["9.99", "abc", "1e2", " 4.5 ", False]))


@st.composite
def message_body(draw):
    payload = {
        "type": draw(st.sampled_from(["purchase", "refund", None])),
        "game_id": draw(st.sampled_from(["2710", "x-uuid", None, 42])),
        "game_name": draw(st.text(alphabet=st.sampled_from(list("Ab é物\"\\'")), max_size=6)),
        "quantity": draw(QTY_VALUES),
        "unit_price": draw(PRICE_VALUES),
        "total_price": draw(PRICE_VALUES),
    }
    for key in list(payload):
        if draw(st.integers(0, 9)) == 0:
            del payload[key]
    body = {"event_id": draw(st.sampled_from(["e1", None, 7])), "source": "web", "entity_id": "user-1",
            "event_ts": draw(TS_VALUES), "payload": draw(st.sampled_from([payload, payload, payload, None, "text", [1]]))}
    if draw(st.integers(0, 7)) == 0:
        del body["event_id"]
    if draw(st.integers(0, 7)) == 0:
        del body["event_ts"]
    if draw(st.integers(0, 15)) == 0:
        body = {"healthcheck": True}
    text = json.dumps(body, ensure_ascii=draw(st.booleans()))
    mutation = draw(st.sampled_from(["none"] * 6 + ["truncate", "trailing", "single_quotes", "brace", "array", "blank"]))
    if mutation == "truncate":
        text = text[: max(0, len(text) - draw(st.integers(1, 10)))]
    elif mutation == "trailing":
        text = text + draw(st.sampled_from([" x", "}", "{}", "] y", ",0", "  \n"]))
    elif mutation == "single_quotes":
        text = text.replace('"', "'")
    elif mutation == "brace":
        text = "{" + text
    elif mutation == "array":
        text = "[" + text + "]"
    elif mutation == "blank":
        text = draw(st.sampled_from(["", "null", "  "]))
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(message_body(), min_size=1, max_size=80))
def test_message_classification_matches_reference(spark, bodies):
    from salescope.functions.messages import classify_messages
    from tests.msgref import classify

    # Made-up message bodies, valid and deliberately damaged.
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "message_id string, data string")
    got = {r.message_id: r for r in classify_messages(df).collect()}
    for i, body in enumerate(bodies):
        reason, landed = classify(body)
        row = got[str(i)]
        assert row.reason == reason, body
        if reason is None:
            assert (row.event_id, row.source, row.event_ts, row.entity_id, row.event_date) == landed[:5], body
            assert row.payload.quantity == landed[5][7] and row.payload.game_name == landed[5][2], body
