"""Operators on single texts, against plain versions of what they compute."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelspark.llm.automaton import Scanner
from parcelspark.llm.bpe import PIECE, Encoder, decode_texts, encode_texts, read_vocabulary
from parcelspark.llm.credentials import RULES, find_secrets, redact_secrets
from parcelspark.llm.decontaminate import find_contamination, remove_contaminated, words_hit
from parcelspark.llm.personal import BASE_KINDS, classify_spans, fit_model, propose_spans
from parcelspark.llm.quality import assess_quality, keep_good
from parcelspark.llm.texts import find_matches
from parcelspark.llm.token_counts import CountTree, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def test_encoder_forgets_rare_pieces_only(vocabulary, monkeypatch):
    monkeypatch.setattr("parcelspark.llm.bpe.REMEMBERED", 4_000)
    monkeypatch.setattr("parcelspark.llm.bpe.KEPT", 1_500)
    small, text = Encoder(vocabulary), " ".join(f"piece{i} of a text" for i in range(300))
    assert small.decode(small.encode(text)).decode() == text
    assert small.size <= 4_200 and "piece" in small
    small.forget_rare()
    assert small.size <= 1_500 and "piece" in small


def test_scanner_finds_what_regular_expressions_find():
    # Made-up credentials, joined at random.
    patterns = [
        (rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        (rb"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        (rb"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    parts = [b"password", b"PassWd", b"secret", b"token", b"api_key", b'"', b" ", b":", b"=", b"abcdefgh", b"abc",
             b"AKIA", b"AKIA123456789012", b"0123456789abcdef" * 2, "é".encode(), b"\n", b"eyJ", b"."]
    scanner, choose = Scanner(RULES), random.Random(1)
    for _ in range(5000):
        data = b"".join(choose.choice(parts) for _ in range(choose.randint(0, 12)))
        expected = sorted((m.start(), i, m.end()) for i, (p, good) in enumerate(patterns) for m in re.finditer(p, data) if good(m))
        assert [x for x in scanner.scan(data) if x[1] < 3] == expected, data


def test_secrets_of_rows_with_nulls_and_clashing_names(spark):
    # Made-up credentials.
    docs = spark.createDataFrame(
        [(1, "é token = 'abcdefgh12'", "x"), (2, None, None), (2, None, None), (3, "", "y")], "doc_id int, text string, secrets string"
    )
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert [tuple(s) for s in found[1]] == [("assign", 2, 21)] and found[2] == [] and found[3] == []
    assert find_secrets(docs).count() == 4 and find_secrets(docs.limit(0)).count() == 0
    assert {r.text for r in redact_secrets(docs).collect()} == {"é <assign>'", None, ""}


def test_encoding_equals_the_public_library_and_decodes(spark, vocabulary, encoder):
    tiktoken = pytest.importorskip("tiktoken")
    public = tiktoken.Encoding("own", pat_str=PIECE, mergeable_ranks=encoder.ranks, special_tokens={})
    choose = random.Random(2)
    parts = ["'re", "'", " ", "  ", "\n", "don't", "12", "é", "!!", "straße", "\x1c", "<|endoftext|>", "日本", "ab" * 50]
    texts = ["".join(choose.choice(parts) for _ in range(choose.randint(0, 12))) for _ in range(2000)] + ["ab" * 20_000]
    for text in texts:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == public.encode_ordinary(text)
        assert encoder.decode(packed) == text.encode()
    docs = spark.createDataFrame([("a b",), (None,), ("",)], "text string")
    decoded = decode_texts(encode_texts(docs, vocabulary), vocabulary).collect()
    assert [bytes(r.decoded) for r in decoded] == [b"a b", b"", b""]


def test_counts_after_edits_equal_new_counts(encoder, monkeypatch):
    monkeypatch.setattr("parcelspark.llm.token_counts.SEGMENT", 2)
    choose = random.Random(3)
    parts = ["'", "re", " ", "  ", "\n", "x", "don't", "12", "é", "'ll", "\t", "a b"]
    for _ in range(3000):
        text = "".join(choose.choice(parts) for _ in range(choose.randint(0, 14)))
        tree = CountTree(text, encoder)
        for _ in range(3):
            start = choose.randint(0, len(text))
            end = choose.randint(start, min(len(text), start + 3))
            new = "".join(choose.choice(parts) for _ in range(choose.randint(0, 3)))
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.total == len(encoder.encode(text)) // 4
            if choose.random() < 0.5:
                tree = CountTree(text, encoder if not text else None, tree.known())  # nothing to encode
                tree.encoder = encoder


def test_later_edits_count_from_the_kept_trees(spark, vocabulary, encoder):
    choose = random.Random(8)
    texts = {i: " ".join(choose.choice(["one", "größer", "12,5", "\n\n", "end."]) for _ in range(n)) for i, n in enumerate([0, 1, 40, 3000, 20_000])}
    edits = "array<struct<start:int,end:int,replacement:string>>"
    docs = spark.createDataFrame([*texts.items(), (9, None)], "id int, text string")
    first = count_tokens(docs.withColumn("edits", F.expr(f"cast(array((3, 9, 'two')) as {edits})")), vocabulary)
    again = first.withColumn("edits", F.expr(f"cast(array((50, 50, ' new'), (100, 120, null)) as {edits})"))
    rows = count_tokens(again, vocabulary, text="edited", segments="segments").collect()
    assert len(rows) == 6
    for r in rows:
        text = texts.get(r.id, "")
        text = text[:3] + "two" + text[9:]
        expected = text[:50] + " new" + text[50:100] + text[120:]
        assert r.edited == expected and r.n_tokens == len(encoder.encode(text)) // 4
        assert r.n_tokens_edited == len(encoder.encode(expected)) // 4 == sum(r.segments.tokens)
        assert r.n_chars_encoded < 2000
    one = spark.createDataFrame([("another text", None)], "text string, edits string").withColumn("edits", F.lit(None))
    for tree, expected in (("array(12), array(99)", 99), ("array(11), array(99)", 2), ("array(12), array(null)", 2), ("null, null", 2)):
        known = one.withColumn("tree", F.expr(f"struct({tree})")).withColumn("_counts", F.lit("kept"))
        assert [(r.n_tokens, r._counts) for r in count_tokens(known, vocabulary, segments="tree").collect()] == [(expected, "kept")]


def test_edits_that_overlap_or_lack_a_place_are_left_out(spark, vocabulary):
    rows = [("one two three", [(4, 7, "2"), (0, 5, "x"), (None, 3, "y")]), (None, None)]
    docs = spark.createDataFrame(rows, "text string, edits array<struct<start:int,end:int,replacement:string>>")
    assert [r.n_tokens_edited for r in count_tokens(docs, vocabulary).orderBy("n_tokens").collect()] == [0, 3]


def test_benchmark_passages(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([("a", " ".join(words)), ("b", "short item"), ("c", None)], "item_id string, text string")
    docs = spark.createDataFrame([
        (1, "x " + " ".join(words[5:18]).upper() + " y"),  # exactly one window
        (2, " ".join(words[5:17])),  # a word too short
        (3, "a Short, item!"), (4, None), (5, ""),
    ], "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.contamination.spans] for r in find_contamination(docs, benchmark).collect()}
    assert found == {1: [("a", 1, 14)], 2: [], 3: [("b", 1, 3)], 4: [], 5: []}
    assert {r.doc_id for r in remove_contaminated(docs, benchmark).collect()} == {2, 4, 5}
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 5


def shared_by_force(text, items):
    """(n_words, n_hit, items) by comparing every window with every place of the text."""
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    for name, item in items:
        own = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(names)


def test_contamination_equals_a_search_for_every_window(spark):
    choose = random.Random(12)
    vocabulary = ["a", "b", "é", "Straße", "x1", "the", "of", "日本"]
    items = [(f"i{k}", " ".join(choose.choices(vocabulary, k=choose.choice([1, 3, 7, 12, 13, 14, 30, 60])))) for k in range(30)]
    items = [(name, text) for name, text in items if len(text.split()) > 5] + [("empty", "--"), ("null", None), ("word", "needle")]
    texts = [None, "", "...", "a needle, found"]
    for _ in range(150):
        words = choose.choices(vocabulary, k=choose.randint(0, 40))
        for _ in range(choose.randint(0, 3)):
            part = (choose.choice(items)[1] or "").split()
            start = choose.randint(0, max(0, len(part) - 5)) if choose.random() < 0.7 else 0
            words += [w.upper() if w.isascii() else w for w in part[start : start + choose.randint(5, 70)]] + choose.choices(vocabulary, k=2)
        texts.append("".join(w + choose.choice([" ", ", ", "\n"]) for w in words))
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(0, texts[-1], "kept")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    found = found.select("*", words_hit(F.col("contamination.spans")).alias("n_hit")).collect()
    assert len(found) == len(rows) and all(r.key == "kept" for r in found)
    for r in found:
        assert (r.contamination.n_words, r.n_hit, sorted({s.item_id for s in r.contamination.spans})) == shared_by_force(r.text, items), r.text


def test_quality_measures_and_boilerplate(spark):
    prose = lambda i: " ".join(f"word{chr(97 + i % 26)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60))
    rows = [(i, prose(i) + "\nShare this page now", "host") for i in range(26)]
    rows += [(100, "a b c a b c", "host"), (101, None, None), (102, "Share this page now\n" * 30, "host")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r.doc_id: r.quality for r in assess_quality(docs).collect()}
    assert all(found[i].kept for i in range(26)) and not found[101].kept and not found[102].kept
    assert tuple(found[100])[:6] == (6, 6, 0, 0, 6, True)
    assert found[102].n_dup_lines == 29
    assert all("Share" not in r.text for r in keep_good(docs).collect())


def test_lines_of_many_texts_are_boilerplate_in_a_large_host(spark):
    prose = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60))
    rows = [(i, prose(i) + ("\nShare this page now" if i < 30 else ""), "large") for i in range(600)]
    rows += [(1000 + i, prose(i) + "\nShare this page now", "small") for i in range(5)] + [(2000, "Share this page now\n" * 30 + prose(0), "large")]
    found = {r.doc_id: r for r in assess_quality(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert len(found) == len(rows) and all(found[key].quality.kept for key, _, _ in rows[:-1])
    assert all(found[i].clean_text == prose(i) for i in range(600))
    assert all("Share" in found[1000 + i].clean_text for i in range(5)) and not found[2000].quality.kept


def test_personal_data_of_made_up_people(spark):
    text = "é mail jo@example.com, 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111; +1 (555) 010-9999. Dear Mr John Smith"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "version 1.2.3.4")], "doc_id int, text string")
    proposed = propose_spans(docs)
    found = {r.doc_id: [text[s.start:s.end] for s in r.personal if s.kind in BASE_KINDS] if r.doc_id == 1 else r.personal
             for r in classify_spans(proposed, fit_model(proposed)).collect()}
    assert found[1] == ["jo@example.com", "10.0.0.30", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert found[2] == [] and [s.kind for s in found[3]] == ["ip"]
    assert fit_model(propose_spans(docs.limit(0))).reliability


def test_persons_with_any_title_are_proposed(spark):
    # Made-up people.
    docs = spark.createDataFrame([(1, "Ms. Adams called at noon."), (2, "Mme Dubois a dit oui.")], "doc_id int, text string")
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.proposed] for r in propose_spans(docs).collect()} == {
        1: [("person", 0, 9)], 2: [("person", 0, 10)]}


def test_classifier_tells_held_out_spans_of_each_kind(spark):
    """Made-up numbers and people: the model is fitted on one half of the texts and judged on the other."""
    choose = random.Random(5)
    lead = {True: ["Please call ", "Contact: ", "My name is ", "Signed, ", ""], False: ["order no. ", "version ", "part # ", "ISBN "]}
    rows = []
    for i in range(800):
        real, n = i % 2 == 0, choose.randint(1000, 9999)
        span = choose.choice([
            f"{choose.choice([212, 415, 650])}-{choose.randint(220, 899)}-{n}" if real else f"{choose.choice([100, 911, 800])}-{choose.choice([100, 911])}-{n}",
            f"{choose.randint(100, 600)}-{choose.randint(10, 99)}-{n}" if real else f"{choose.choice(['000', '666', '912'])}-00-{n}",
            f"Dr. {choose.choice(['Anna', 'Paul', 'Ingrid'])} {choose.choice(['Jones', 'Weber'])}" if real else f"Dr {choose.choice(['West', 'Monday', 'Suite'])}",
        ])
        rows.append((i, f"{choose.choice(lead[real])}{span} and more"))
    proposed = propose_spans(spark.createDataFrame(rows, "doc_id int, text string"))
    model = fit_model(proposed.filter("doc_id % 4 < 2"))
    assert model == fit_model(proposed.filter("doc_id % 4 < 2").repartition(5))
    found = classify_spans(proposed.filter("doc_id % 4 >= 2"), model).collect()
    right = [bool(r.personal) == (r.doc_id % 2 == 0) for r in found]
    assert len(right) == 400 and all(r.proposed for r in found) and sum(right) > 0.9 * len(right)


def test_places_of_many_matches(spark):
    texts = ["é ".join(f"ab{i}x" for i in range(n)) for n in (2500, 1000, 1)] + ["", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", find_matches(F.col("text"), "[0-9]+").alias("m"))
    for row in found.collect():
        text = texts[row.id]
        assert row.m is None if text is None else [tuple(m) for m in row.m] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)]


def test_stages_keep_columns_of_any_name(spark):
    names = ["_host", "_common", "key", "key_2", "row", "spans", "clean_text", "quality", "contamination", "host", "n"]
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words, "a"), (None, words, None), (3, None, "a")], "doc_id int, text string, source string")
    docs = docs.withColumns({name: F.lit(name) for name in names})
    benchmark = spark.createDataFrame([("i", "something else")], "item_id string, text string")
    for kept, expected in ((keep_good(docs), 2), (remove_contaminated(docs, benchmark), 3)):
        rows = kept.collect()
        assert kept.columns == docs.columns and len(rows) == expected and all(r[name] == name for r in rows for name in names)
    for empty in (keep_good(docs.limit(0)), remove_contaminated(docs.limit(0), benchmark), assess_quality(docs.limit(0))):
        assert empty.count() == 0
