"""JSON payload flattening: edge cases, odd payloads, and the lossy law."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.operators.json_leaves import NOT_AN_OBJECT, NOT_JSON, flatten_json, json_leaves, payload_leaves
from millrace.plans.messages import flatten_json_lossy, flatten_json_messages, messages_of


def test_first_element_of_record_arrays_and_scalar_arrays():
    leaves, reject = payload_leaves('{"m":[{"e":{"v":1.5}},{"e":{"v":9}}],"z":[1,2]}')
    assert reject is None
    assert leaves == {"v": "1.5", "z": "[1,2]"}


def test_blank_and_colon_strings():
    payload = '{"a":"x","b":"","c":"1:2","d":"  "}'
    assert payload_leaves(payload)[0] == {"a": "x", "b": "", "c": "1:2", "d": "  "}
    assert payload_leaves(payload, lossy=True)[0] == {"a": "x"}


def test_numbers_keep_their_text_and_nulls_are_omitted():
    leaves, _ = payload_leaves('{"a":1.50,"b":1e3,"c":-0,"d":null,"e":true,"f":[1.0,"x",null],"g":{},"h":[]}')
    assert leaves == {"a": "1.50", "b": "1e3", "c": "-0", "e": "true", "f": '[1.0,"x",null]', "g": "{}", "h": "[]"}


def test_json_object_inside_a_string_is_walked():
    leaves, _ = payload_leaves('{"outer":"{\\"inner\\": {\\"k\\": \\"06:00\\"}}","n":"[1]"}')
    assert leaves == {"k": "06:00", "n": "[1]"}


def test_last_name_in_document_order_wins():
    leaves, _ = payload_leaves('{"v":1,"a":{"v":2},"b":[{"v":3}]}')
    assert leaves == {"v": "3"}


def test_lossy_drop_uncovers_an_earlier_leaf():
    # Made-up payload: a later colon-holding value hides an earlier one of the same name.
    payload = '{"t":"early","x":{"t":"06:00"}}'
    assert payload_leaves(payload)[0] == {"t": "06:00"}
    assert payload_leaves(payload, lossy=True)[0] == {"t": "early"}


def test_unicode_is_kept():
    leaves, _ = payload_leaves('{"name":"Kühlmittel \\u79bb","list":["ä"]}')
    assert leaves == {"name": "Kühlmittel 离", "list": '["ä"]'}


def test_rejects():
    assert payload_leaves("")[1] == NOT_JSON
    assert payload_leaves(None)[1] == NOT_JSON
    assert payload_leaves("null")[1] == NOT_AN_OBJECT
    assert payload_leaves("[]")[1] == NOT_AN_OBJECT
    assert payload_leaves('{"a": 1')[1] == NOT_JSON
    assert payload_leaves("{}") == ({}, None)


def test_spark_job_equals_direct_walk(spark, odd):
    rows = messages_of(spark, odd).collect()
    expected = set()
    for r in rows:
        leaves, _ = payload_leaves(r["payload"])
        expected |= {(r["message_id"], k, v) for k, v in leaves.items()}
    got = {tuple(r) for r in flatten_json_messages(spark, odd).collect()}
    assert got == expected


def test_lossy_pairs_are_a_subset_except_uncovered(spark, sf001):
    full = {(r[0], r[1]): r[2] for r in flatten_json_messages(spark, sf001).collect()}
    lossy = {(r[0], r[1]): r[2] for r in flatten_json_lossy(spark, sf001).collect()}
    for key, value in lossy.items():
        if full.get(key) != value:
            # the full walk must hold a blank or colon-holding leaf there that the lossy walk dropped
            assert key in full and (":" in full[key] or not full[key].strip())


def test_every_message_is_either_walked_or_rejected(spark, odd):
    out = json_leaves(messages_of(spark, odd))
    rejected = {r[0] for r in out.where("reject IS NOT NULL").select("message_id").collect()}
    walked = {r[0] for r in out.where("reject IS NULL").select("message_id").collect()}
    assert not rejected & walked
    total = messages_of(spark, odd).count()
    empty_objects = sum(1 for r in messages_of(spark, odd).collect() if payload_leaves(r["payload"]) == ({}, None))
    assert len(rejected) + len(walked) + empty_objects == total


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=12)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(max_size=4), json_values, max_size=5))
def test_lossy_never_invents_pairs(doc):
    payload = json.dumps(doc)
    full, _ = payload_leaves(payload)
    lossy, _ = payload_leaves(payload, lossy=True)
    assert set(lossy) <= set(full)
    for name, value in lossy.items():
        if value != full[name]:
            assert ":" in full[name] or not full[name].strip()


def test_flatten_json_runs_in_tasks(spark, sf0001, capsys):
    flatten_json(messages_of(spark, sf0001)).explain()
    assert "MapInPandas" in capsys.readouterr().out
