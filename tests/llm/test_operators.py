"""Corpus operators against brute force, on small rows made up for these tests."""

import base64
import hashlib
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from statemood.llm import contamination, line_rules, mixing, personal_data, simhash, substrings, tokens
from statemood.llm import toxicity, url_rules, warc

SCHEMA = "doc_id long, text string, source string, spans string, pattern int, host string, boilerplate long"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    """Texts that share passages, with nulls, empty and long texts, copies and a repeated row."""
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rnd.choice(vocabulary) for _ in range(30)]
    texts = []
    for i in range(40):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(1, 80))]
        if i % 4 == 0:
            words[len(words) // 2:len(words) // 2] = passage[i % 7:]
        texts.append(" ".join(words) + ("\n" if i % 3 else " é ") + "Shared line of the host")
    texts += [None, "", " \n\t ", texts[3], texts[3] + " x", " ".join(["again"] * 3000), "ÄÖ 漢字 😀"]
    return [(i, t, None if i % 9 == 0 else f"s{i % 3}", "own", i, "h", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[5], (None, "no id " * 30, None, None, None, None, None)],
                                 SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_go_from_later_documents(docs, none):
    got = {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs, 5).collect()}
    texts = {(r.doc_id if r.doc_id is not None else 1 << 62, r.text) for r in docs.collect()}
    first = {}
    for i, text in sorted(texts, key=lambda x: x[0]):
        words = SPACE.findall(text or "")
        for k in range(len(words) - 4):
            first.setdefault(tuple(words[k:k + 5]), i)
    want = set()
    for i, text in texts:
        words = SPACE.findall(text or "")
        gone = {k + j for k in range(len(words) - 4) for j in range(5) if first[tuple(words[k:k + 5])] < i}
        want.add((None if i == 1 << 62 else i, len(words), len(gone),
                  " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == want
    assert substrings.remove_repeats(none).count() == 0


def test_bit_planes_find_every_pair_within_the_radius():
    rnd = np.random.default_rng(2)
    base = rnd.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.concatenate([base, base ^ np.uint64(0b111), base ^ np.uint64(0b1111 << 30)])
    for radius in (0, 1, 3, 4):
        planes = simhash.BitPlanes(values, radius)
        for distance in (1, 40, 63, 64, 80):
            if distance < len(values):
                near = planes.near(distance, np.ones(len(values) - distance, bool)).tolist()
                assert near == [i for i in range(len(values) - distance)
                                if int(values[i] ^ values[i + distance]).bit_count() <= radius]


def test_simhash_groups(spark, docs, none, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 2)  # small parts, so that buckets are cut
    got = simhash.near_duplicates(docs).collect()

    def brute(text):
        words = [w.lower() for w in SPACE.findall(text or "")]
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r.doc_id, r.fp % (1 << 64)) for r in got}
    ascii_docs = [r for r in docs.collect() if (r.text or "").isascii()]
    assert {(r.doc_id, brute(r.text)) for r in ascii_docs} <= prints
    group = {i: {i} for i, _ in prints}
    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 3 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    first = {i: min((x for x in g if x is not None), default=None) for i, g in group.items()}
    assert {(r.doc_id, r.component_id) for r in got} == set(first.items())
    left = simhash.first_of_groups(spark, docs)
    assert left.columns == docs.columns and left.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(none).count() == 0


def test_benchmark_windows(spark, docs, none):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [("a", " ".join(texts[1].split()[:14]).upper()), ("b", "Again, again"), ("c", None), ("d", "..."),
             ("e", "not in any text")]
    table = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[0-9a-z\x80-\U0010ffff]+")

    def ascii_lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    windows = {}
    for name, text in items:
        words = word.findall(ascii_lower(text))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k:k + 10]), set()).add(name)
    found = contamination.find_items(docs, table)
    for r in found.collect():
        words = word.findall(ascii_lower(r.text))
        hit, names = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        flags = contamination.hit_words(r.spans, len(words)) if r.spans else np.zeros(len(words), bool)
        assert set(np.flatnonzero(flags).tolist()) == hit and set(r["items"]) == names
    clean = contamination.clean_documents(docs, table)
    assert clean.columns == docs.columns and clean.where("spans = 'own'").count() > 30
    assert contamination.find_items(clean, table).where("size(items) > 0").count() == 0
    assert contamination.find_items(none, table.limit(0)).count() == 0


def test_line_rules(spark, docs, none):
    got = {r.doc_id: r for r in line_rules.judge_documents(docs, max_documents=5).collect()}
    for r in docs.collect():
        text, own = r.text or "", got[r.doc_id]
        words = SPACE.findall(text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) for j in range(8) if runs[tuple(words[i:i + 8])] > 1}
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert own.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert got[1].boilerplate == [1]  # the shared line
    assert line_rules.clean_documents(spark, docs).columns == docs.columns
    assert line_rules.judge_documents(none).count() == 0


def test_template_lines_are_found_and_copies_keep_theirs(spark):
    # Pages made up for this test: much template with one line of their own, and edited copies of one text.
    rnd = random.Random(3)

    def line(n=8):
        return " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(n))

    template, lines = [line() for _ in range(20)], [line(40) for _ in range(6)]
    pages = ["\n".join([*template[:9], line(), *template[9:]]) for _ in range(40)]
    copies = []
    for i in range(40):
        words = lines[i % 6].split()
        words[i % 40] = f"edit{line(1)}"
        copies.append("\n".join([*lines[:i % 6], " ".join(words), *lines[i % 6 + 1:]]))
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(pages + copies)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert all(sorted(got[i].boilerplate) == [k for k in range(21) if k != 9] for i in range(40))
    assert all(got[i].boilerplate is None and got[i].kept for i in range(40, 80))


def test_mix_comes_near_its_targets(spark, docs, none):
    sized, plan, sources = mixing.plan_mix(docs, F.array("source"))
    rows = mixing.with_copies(sized, plan).collect()
    targets = {mixing.json.dumps([r.source]): r.target for r in sources.collect()}
    taken, largest = Counter(), Counter()
    for r in rows:
        assert 0 <= r.copies <= 2
        largest[r.pattern] = max(largest[r.pattern], r.size)
        taken[r.pattern] += r.copies * r.size
    assert all(abs(taken[p] - t) <= largest[p] / 2 for p, t in targets.items())
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows if r.size or r.copies)
    assert mixing.mix_documents(spark, none).count() == 0


def test_draw_can_end_before_the_first_document(spark):
    sized = spark.createDataFrame([("p", -(1 << 63) + 5, 10), ("p", 7, 4)], "pattern string, place long, size long")
    plan = mixing.draw_plan(sized, {"p": (14, {"a": 5})})
    assert {r.size: r.copies for r in mixing.with_copies(sized, plan).collect()} == {10: 0, 4: 1}


@pytest.mark.parametrize("seed", range(4))
def test_a_very_long_document_keeps_the_mix_near_its_target(spark, seed):
    # Sizes made up for this test; one document holds half of all words, and copies share a place.
    rnd = random.Random(seed)
    places = [rnd.randrange(-(1 << 63), 1 << 63) for _ in range(201)]
    rows = [("p", p, 100) for p in places[:200]] + [("p", places[200], 20_000), ("p", places[0], 100)]
    sized = spark.createDataFrame(rows, "pattern string, place long, size long")
    drawn = mixing.with_copies(sized, mixing.draw_plan(sized, {"p": (40_100, {"a": 60_000})})).collect()
    assert abs(sum(r.copies * r.size for r in drawn) - 60_000) <= 100
    assert {r.copies for r in drawn} <= {1, 2}


def test_shared_documents_are_routed_before_any_is_repeated():
    routes = mixing.route_words([(["a"], 10), (["a", "b"], 10)], {"a": 12, "b": 8})
    assert routes == [{"a": 10}, {"a": 2, "b": 8}]
    assert mixing.route_words([(["a"], 10)], {"a": 15}) == [{"a": 15}]


def test_captures_come_back_whole(spark):
    # Pages made up for this test; one payload looks like the start of a record.
    pages = [(1, "http://a.example/x", "same"), (2, None, "same"), (3, "http://b.example", None), (4, "no url", ""),
             (5, "http://c.example/a b", "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\né")]
    path = tempfile.mkdtemp(prefix="warc-test-") + "/archive"
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    got = {int(r.metadata[0].head.split()[1]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        assert r.type == ("revisit" if page in (1, 3) else "response")
        assert r.response.payload == (None if r.type == "revisit" else data)
        assert (r.response.payload_bytes, r.response.payload_digest) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.request.head.startswith("GET /")


def test_a_payload_of_most_pages_is_split_over_tasks(spark, small_splits):
    # Pages made up for this test; half of them have the same payload.
    digest = F.when(F.col("id") % 2 == 0, "same").otherwise(F.concat(F.lit("p"), F.col("id") % 500))
    pages = spark.range(0, 40_000, 1, 8).select(F.col("id").alias("page_id"), digest.alias("digest"),
                                                F.sha2(F.col("id").cast("string"), 256).alias("html"))
    named = warc.with_first_page(pages)
    assert {r.first_id for r in named.where("digest = 'same'").collect()} == {39_998}
    assert len(named.collect()) == 40_000
    assert "skew=true" in named._jdf.queryExecution().executedPlan().toString()


def test_url_rules():
    trie = url_rules.UrlTrie([*url_rules.EXAMPLE_RULES, ("allow", "x.org", "/a"), ("block", "x.org", "/a")])
    cases = {("m.example.net", "/en/1"): "example.net/en/", ("m.example.net", "/de/"): "net/", ("example.net", "/en"): "net/",
             ("badexample.com", "/de/"): None, ("a.example.com", "/de/x"): "example.com/de/", ("", ""): None, ("net", ""): None,
             ("x.org", "/abc"): "x.org/a"}
    assert {k: (trie.match(*k) or (None,))[0] for k in cases} == cases
    assert trie.match("x.org", "/abc")[1] == "block"


def test_personal_data_rules(spark, none):
    # Numbers and addresses made up for this test.
    texts = ["é mail a.b@c.example.org_x@y.org now", "ip 10.0.0.300 or 010.2.3.4.5.6.7.8", "card 4111 1111-1111 1111, no 4111111111111112",
             "call +1 (555) 010-9999.", "+1 2", None, "9" * 5000, "a" * 5000 + "@b.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.list_personal_data(docs).collect()}
    assert got[0].base_spans == "email:7:24,email:24:32"
    assert got[1].base_spans == "ip:17:26,ip:27:34"
    assert got[2].base_spans == "card:5:24" and got[3].base_spans == "phone:5:22"
    assert [got[i].base_spans for i in (4, 5, 6)] == ["", "", ""] and got[7].n_email == 1
    assert personal_data.list_personal_data(none).count() == 0


def test_national_phone_numbers_are_found(spark):
    # Numbers made up for this test: known ones with a plus, national ones, and order numbers.
    rnd = random.Random(5)
    texts = []
    for i in range(300):
        area, end = rnd.randint(200, 999), rnd.randint(1000, 9999)
        texts.append([f"call +1 ({area}) 555-{end} now", f"call +1-{area}-555-{end} now", f"order {rnd.randint(10**11, 10**12)} came"][i % 3])
    national = ["call (555) 123-4567 now", "call 555-123-4567 now", "call 1-800-555-0199 now"]
    docs = spark.createDataFrame(list(enumerate(texts + national)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.list_personal_data(docs).collect()}
    assert [got[i] for i in (300, 301, 302)] == ["phone:6:19", "phone:5:17", "phone:5:19"]
    assert not any(got[i] for i in range(2, 300, 3))


def test_many_long_numbers_leave_addresses_found(spark, monkeypatch):
    # Addresses and numbers made up for this test.
    monkeypatch.setattr(personal_data, "MAX_EXAMPLES", 1000)
    rnd = random.Random(6)
    texts = [f"mail {''.join(rnd.choices('abcdefgh', k=6))}@mail.example now" for _ in range(200)]
    texts += [" ".join(str(rnd.randint(10**13, 10**14)) + " ;" for _ in range(100)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, "mail abcdeé@mail.example now"])), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.list_personal_data(docs).collect()}
    assert got[260] == "email:5:24"


def test_toxicity_is_learned(spark, none):
    # Labels made up for this test: texts with one of two invented insults.
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices("ab cd ef gh ij kl".split(), k=30) + [rnd.choice(["zorkish", "blimful"])] * (i % 3 == 0)),
             int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_documents(docs, docs.where("doc_id % 4 > 0").select("doc_id", "toxic")).collect()}
    assert len(got) == 601 and 0 <= got[600] <= 1
    held_out = [(got[i] >= 0.5) == bool(label) for i, _, label in rows if i % 4 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert toxicity.score_documents(none, docs.select("doc_id", "toxic")).count() == 0


def test_few_shouted_words_count_in_a_long_text():
    # An insult made up for this test.
    text = b"quiet words " * 100 + b"YOU FOOL"
    assert toxicity.features(text, set(), {}, set())[toxicity.FEATURES.index("shouted")] == 2 / 202


def test_benchmark_items_without_id_are_searched(spark):
    docs = spark.createDataFrame([(1, "before the hidden answer after")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "hidden answer"), ("a", "the")], "item_id string, text string")
    found = contamination.find_items(docs, items).first()
    assert contamination.hit_words(found.spans, 5).tolist() == [False, True, True, True, False]
    assert found["items"] == ["a"]


def test_token_files_round_trip(spark, docs, none):
    from tokenizers import Tokenizer
    path = tempfile.mkdtemp(prefix="tokens-test-") + "/ids"
    name = tokens.tokenizer_file()
    tokens.write_token_files(docs, path, name)
    tokenizer = Tokenizer.from_file(name)
    want = sorted(([r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]] for r in docs.collect()),
                  key=lambda x: (x[0] is not None, x[0], len(x[1])))
    got = {(r.doc_id, tuple(r.ids)) for r in tokens.read_token_files(spark, path).collect()}
    assert got == {(i, tuple(ids)) for i, ids in want}
    spans = sorted(tokens.token_spans(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in spans] == [i for i, _ in want]
    assert [r.start for r in spans] == np.cumsum([0, *(r.n_tokens for r in spans)])[:-1].tolist()
    assert tokens.encode_documents(spark, none).count() == 0
