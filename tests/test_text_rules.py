"""Golden cases for the text, address, time and message rules, on rows built here."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statemood.functions import messages as msg
from statemood.functions import text as tx
from statemood.functions.address import address_parts
from statemood.functions.timeparse import to_local_time
from statemood.operators.lemmas import lemma_table

# Post texts invented for these tests: (raw text, cleaned words joined by spaces).
CLEANING_CASES = [
    ("Sooooo GOOD!!! :)", "soo good EMOJIsmile"),
    ("great:)", "greatEMOJIsmile"),
    ("see https://t.co/x1 now", "see URL now"),
    ("see http://a.b\nlost kept", "see URL kept"),
    ("www.site.com and www.site.com", "site com and URL"),
    ("@Ann, hello bob@mail.com", "USER hello bob USER"),
    ("@ann stays", "USER stays"),
    ("fun :P :-D", "fun"),
    ("O:-)", "oEMOJIsmile"),
    (":-:)", "EMOJIvampireMOJIsmile"),
    ("yes;Do", "yesEMOJIwinko"),
    ("cc:@ann", "ccEMOJIshockedann"),
    ("@ann:) yes", "USER yes"),
    ("#Vote2020 #vote no 100", "vote"),
    ("don't café", "don caf"),
    ("aaa zzzz the", "the"),
    ("\U0001F600 !!", ""),
    ("", ""),
    (None, None),
]


def one_col(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_cleaning_goldens(spark):
    df = one_col(spark, [c[0] for c in CLEANING_CASES]).select(
        "t", F.array_join(tx.tokenize("t"), " ").alias("out"))
    got = {r["t"]: r["out"] for r in df.collect()}
    for raw, expected in CLEANING_CASES:
        assert got[raw] == expected, raw


def test_each_step_alone(spark):
    df = one_col(spark, ["İx", "a http://x\ty b", " www.q r", "x:(y", "mail a@b c",
                         "é😀", "aaaa\n\n\n\r\r\rb"])
    out = df.select(tx.lowercase("t").alias("lo"), tx.mask_urls("t").alias("url"),
                    tx.replace_emoticons("t").alias("emo"), tx.mask_mentions("t").alias("men"),
                    tx.strip_symbols("t").alias("sym"), tx.squeeze_repeats("t").alias("sq"))
    rows = out.collect()
    assert rows[0]["lo"] == "i̇x"
    assert rows[1]["url"] == "a  URL b"
    assert rows[2]["url"] == " URL r"
    assert rows[3]["emo"] == "xEMOJIsady"
    assert rows[4]["men"] == "mail a USER c"
    assert rows[5]["sym"] == "  "
    assert rows[6]["sq"] == "aa\n\n\n\r\rb"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=8))
def test_words_are_three_ascii_letters(spark, texts):
    words = one_col(spark, texts).select(F.explode(tx.tokenize("t")).alias("w")).collect()
    for r in words:
        assert len(r["w"]) >= 3 and r["w"].isascii() and r["w"].isalpha()


def test_address_parts(spark):
    df = one_col(spark, ["Austin, Travis County, Texas, United States", "Ohio, United States",
                         "United States", " a ,\tb , ,c ", None], "d")
    rows = df.select(address_parts("d").alias("p")).collect()
    assert tuple(rows[0]["p"]) == ("Travis County", "Texas", "United States")
    assert tuple(rows[1]["p"]) == (None, "Ohio", "United States")
    assert tuple(rows[2]["p"]) == (None, None, "United States")
    assert tuple(rows[3]["p"]) == ("b", "", "c")
    assert rows[4]["p"] == (None, None, None)


LOCAL_TIME_CASES = [
    ("Fri Nov 24 17:49:36 +0000 2023", dt.datetime(2023, 11, 25, 0, 49, 36)),
    ("Fri Nov 24 17:49:36 -0500 2023", dt.datetime(2023, 11, 25, 0, 49, 36)),
    ("2023-12-31T20:00:00.987Z", dt.datetime(2024, 1, 1, 3, 0, 0)),
    ("2023-12-31T20:00:00+02:00", dt.datetime(2024, 1, 1, 3, 0, 0)),
    ("2023-12-31", dt.datetime(2023, 12, 31, 7, 0, 0)),
    ("Thu Feb 30 00:00:00 +0000 2023", None),
    ("2023-01-01T24:00:00Z", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_local_time(spark):
    df = one_col(spark, [c[0] for c in LOCAL_TIME_CASES]).select(
        "t", to_local_time("t").alias("v"))
    got = {r["t"]: r["v"] for r in df.collect()}
    for raw, expected in LOCAL_TIME_CASES:
        assert got[raw] == expected, raw


def test_lemmas(spark):
    lexicon = one_col(spark, ["tax", "policy", "woman", "vote", "wa", "glass", "glasses",
                              "mouse", "church", "good"], "lemma")
    exceptions = spark.createDataFrame([("mice", "mouse")], "form string, lemma string")
    tokens = one_col(spark, ["taxes", "policies", "women", "votes", "churches", "mice",
                             "glasses", "was", "running", "USER", "good"], "token")
    got = {r["token"]: r["lemma"] for r in lemma_table(tokens, lexicon, exceptions).collect()}
    assert got == {"taxes": "tax", "policies": "policy", "women": "woman", "votes": "vote",
                   "churches": "church", "mice": "mouse", "glasses": "glass", "was": "wa",
                   "running": "running", "USER": "USER", "good": "good"}


# Message values made up for this test, some deliberately malformed.
DECODE_CASES = [
    ('{"tweet":"a","state":"Ohio","x":1}', ("a", "Ohio", None), None),
    ('{"tweet":12}', ("12", None, None), None),
    ("{bad", (None, None, None), "bad_json"),
    ("", (None, None, None), "no_value"),
    (None, (None, None, None), "no_value"),
    ('{"tweet":NaN,"state":"Ohio"}', ('"NaN"', "Ohio", None), None),
    ('{"tweet":null}', (None, None, None), "no_tweet"),
    ('{"state":"X"}', (None, "X", None), "no_tweet"),
    ("[1,2]", (None, None, None), "bad_json"),
]


def test_decode_and_reject(spark):
    df = spark.createDataFrame([(None if v is None else bytearray(v.encode()),)
                                for v, _, _ in DECODE_CASES], "value binary")
    d = df.select("value", msg.decode_post_message("value").alias("d"))
    rows = d.select(msg.value_text("value").alias("v"), "d.tweet", "d.state", "d.state_code",
                    msg.reject_reason("value", "d").alias("reason")).collect()
    got = {r["v"]: ((r["tweet"], r["state"], r["state_code"]), r["reason"]) for r in rows}
    for value, fields, reason in DECODE_CASES:
        assert got[value] == (fields, reason), value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(), st.one_of(st.none(), st.text()),
                          st.one_of(st.none(), st.text())), min_size=1, max_size=6))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "tweet string, state string, state_code string")
    enc = df.select("*", msg.encode_post_message().alias("value"))
    back = enc.select("tweet", "state", "state_code", "value",
                      msg.decode_post_message("value").alias("d")).collect()
    for r in back:
        assert (r["d"]["tweet"], r["d"]["state"], r["d"]["state_code"]) == \
            (r["tweet"], r["state"], r["state_code"])
        assert set(json.loads(r["value"])) == {"tweet", "state", "state_code"}


def test_score_message_omits_nulls(spark):
    df = spark.createDataFrame([("Ohio", None, 1, "2024-01-01 00:00:00", "alpha")],
                               "state string, state_code string, sentiment int, "
                               "timestamp string, name string")
    value = df.select(msg.encode_score_message().alias("v")).first()["v"]
    assert value == '{"state":"Ohio","sentiment":1,"timestamp":"2024-01-01 00:00:00","name":"alpha"}'


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Ho_Chi_Minh"])
def test_stamp_time_is_utc_text_whatever_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        v = spark.range(1).select(msg.stamp_time("2024-03-01 12:00:00.750 UTC").alias("t"))
        assert v.first()["t"] == "2024-03-01 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "good", "day", "the", "good"],), (None,)], "t array<string>")
    rows = df.select(tx.remove_stopwords("t", ["the", "day"]).alias("k"),
                     tx.remove_stopwords("t").alias("d")).collect()
    assert rows[0]["k"] == ["good", "good"]
    assert rows[0]["d"] == ["good", "day", "good"]
    assert rows[1]["k"] is None


def test_state_preference(spark):
    from statemood.operators.geo import resolve_state
    states = spark.createDataFrame([("Washington", "WA"), ("Indiana", "IN"),
                                    ("Pennsylvania", "PA")], "state string, state_code string")
    rows = spark.createDataFrame([(1, "Washington", "District of Columbia"),
                                  (2, "Indiana", "Pennsylvania"), (3, None, "Indiana"),
                                  (4, "texas", "Ohio ")], "id int, state_1 string, state_2 string")
    first = {r["id"]: (r["state"], r["state_code"]) for r in resolve_state(rows, states).collect()}
    second = {r["id"]: (r["state"], r["state_code"])
              for r in resolve_state(rows, states, prefer_second=True).collect()}
    assert first == {1: ("Washington", "WA"), 2: ("Indiana", "IN"), 3: ("Indiana", "IN"),
                     4: (None, None)}
    assert second == {1: (None, None), 2: ("Pennsylvania", "PA"), 3: ("Indiana", "IN"),
                      4: (None, None)}
