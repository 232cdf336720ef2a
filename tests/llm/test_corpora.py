"""Operators that compare texts with each other, and the archives, against plain versions."""

import random
import re

from pyspark.sql import functions as F

from parcelspark.llm.chats import format_chats
from parcelspark.llm.repeats import remove_repeats, units
from parcelspark.llm.similar import keep_one_of_similar, rows_in_band, similar_documents
from parcelspark.llm.warc import look_up, read_archives, write_archives


def similar_by_force(texts, words, percent):
    sets, root = {}, {key: key for key in texts}
    for key, text in texts.items():
        found = (text or "").lower().split()
        size = min(words, len(found))
        sets[key] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {key: (len(sets[key]), root[key]) for key in texts}


def test_similar_documents_equal_all_pairs(spark, monkeypatch):
    choose = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    texts = {0: None, 1: "", 2: "one", 3: "ONE", 4: "one two"}
    for key in range(5, 60):
        words = list(base)
        for _ in range(choose.randint(0, 4)):
            words[choose.randrange(80)] = f"x{choose.randrange(1000)}"
        texts[key] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    expected = similar_by_force(texts, 4, 85)
    for size in (1000, 20):  # in one part, and in several
        monkeypatch.setattr("parcelspark.llm.similar.PART_SETS", size)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words=4, percent=85).collect()}
        assert found == expected
    assert similar_documents(docs.limit(0)).count() == 0
    repeated = docs.union(docs.filter("doc_id in (2, 3)"))
    assert {r.doc_id for r in keep_one_of_similar(repeated, words=4, percent=85).collect()} == {c for _, c in expected.values()}


def test_repeated_passages_stay_once(spark):
    passage = "The same long passage stands here again. " * 1 + "It has more than twenty words in two sentences, as a reader can count. "
    rows = [(1, "First. " + passage + "End one."), (2, "Other start. " + passage + "End two."), (3, "First. Short."), (4, None)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id int, text string"), least_words=20).collect()}
    assert found[1].text == rows[0][1] and found[1].removed == []
    assert found[2].text == "Other start. End two."
    assert [rows[1][1][s.start:s.end] for s in found[2].removed] == [passage]
    assert found[3].text == "First. Short." and found[4].text is None


def test_passages_repeat_within_long_sentences(spark):
    shared = " ".join(f"word{i}" for i in range(60))
    texts = {1: f"Here it starts and then {shared} until it ends.", 2: f"Elsewhere, {shared.replace('word30 ', 'word30, ')} goes on."}
    assert all("".join(units(text)) == text for text in texts.values())
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert found[1].text == texts[1]
    assert found[2].text.startswith("Elsewhere,") and found[2].text.endswith("goes on.")
    left = [w for w in found[2].text.split() if w.startswith("word")]
    assert len(left) < 30 and len(found[2].text) + sum(s.end - s.start for s in found[2].removed) == len(texts[2])


def test_passages_repeat_within_long_sentences_of_any_language(spark):
    choose = random.Random(7)
    french = "une maison blanche avec sa petite porte verte et son vieux toit rouge que nous avons vue hier matin sous la pluie fine".split()
    russian = "белый дом стоит у широкой реки где старый мост ведёт через воду к зелёному лесу и дальше на север".split()
    chinese = [chr(0x4E00 + i) for i in range(900)]
    for words, space in ((french, " "), (russian, " "), (chinese, "")):
        def some(n):
            return space.join(choose.choice(words) for _ in range(n))
        shared = [some(50) for _ in range(40)]
        rows = [(2 * i + j, space.join([some(9 + 5 * j), text, some(12 - 4 * j)])) for i, text in enumerate(shared) for j in (0, 1)]
        found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
        for key, text in rows:
            assert "".join(units(text)) == text
            cut = [text[s.start:s.end].strip() for s in found[key].removed]
            assert len(cut) == key % 2 and all(c in text and c in rows[key - 1][1] for c in cut)


def words_in(text):
    return re.findall(r"\w+", (text or "").lower())


def test_no_long_passage_stands_in_two_texts(spark):
    choose = random.Random(11)
    names = [f"n{i}" for i in range(5_000)]
    shared = [choose.choices(names, k=60) for _ in range(8)]
    rows = []
    for i in range(60):
        words = choose.choices(names, k=30)
        for passage in choose.sample(shared, k=choose.randint(0, 3)):
            words += passage + choose.choices(names, k=25)
        rows.append((i // 2, " ".join(w + ("." if w[-1] == "7" else choose.choice(["", "", ","])) for w in words), i))  # two for each key
    rows += [rows[0], (None, rows[3][1], 98), (7, None, 99)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _id int").withColumn("units", F.lit("kept"))
    found = remove_repeats(docs).collect()
    texts = {r._id: r.text for r in found}
    assert len(found) == len(rows) and all(r.units == "kept" for r in found)
    assert texts[98] == rows[3][1] and texts[99] is None
    before = {number: text for _, text, number in rows}
    standing = {}
    for number, text in texts.items():
        if number == 98:
            continue
        words = words_in(text)
        for i in range(len(words) - 49):
            assert standing.setdefault(tuple(words[i : i + 50]), number) == number
        # What went stands elsewhere, and nothing else went.
        for span in next(r.removed for r in found if r._id == number):
            passage = " ".join(words_in(before[number][span.start : span.end]))
            assert sum(passage in " ".join(words_in(other)) for other in before.values()) > 1
    kept = {w for text in texts.values() for w in words_in(text)}
    assert kept == {w for text in before.values() for w in words_in(text)}


def test_only_whole_conversations_are_rendered(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|im_end|> hello"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "<|im_end|> hello"), (3, 1, "assistant", "<|im_end|> hello"), (4, 0, None, None), (None, 0, "user", "x")]
    chats = {r.conv_id: (r.n_turns, r.text) for r in format_chats(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert chats == {
        2: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n< |im_end|> hello<|im_end|>"),
        4: (1, "<|im_start|>unknown\n<|im_end|>"),
    }


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://b.example.com/x?y=1", "<p>é</p>"), (2, "http://a.example.com/", "same"), (3, None, "same"),
             (4, "http://a.example.com/", None), (5, "http://a.example.com/", "")]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("response", None, 9), 2: ("revisit", 3, 4), 3: ("response", None, 4), 4: ("revisit", 5, 0), 5: ("response", None, 0)}
    assert bytes(rows[1].payload).decode() == "<p>é</p>"
    wanted = spark.createDataFrame([("http://a.example.com/",), ("http://none.example.com/",), (None,)], "url string")
    assert {r.page_id for r in look_up(wanted, folder).collect()} == {2, 4, 5}


def test_archives_of_repeated_rows_and_rows_without_a_key(spark, tmp_path):
    pages = [(1, "http://a.example.com/", "same"), (1, "http://a.example.com/", "same"), (1, None, "other"),
             (2, "http://a.example.com/", "same"), (2, "http://a.example.com/", "same"), (None, "http://a.example.com/", "same")]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = [(r.page_id or 0, r.record_type, r.refers_to or 0) for r in read_archives(spark, folder).collect()]
    assert sorted(found) == [(0, "response", 0), (1, "response", 0), (1, "revisit", 2), (1, "revisit", 2), (2, "response", 0), (2, "response", 0)]


def test_weak_links_are_found_too(spark):
    assert [rows_in_band(p) for p in (90, 85, 80)] == [8, 8, 8]
    # Made-up words: each even text shares 40 of 80 different words with the next one, a similarity of exactly 50 %.
    texts = {}
    for pair in range(300):
        words = [f"w{pair}x{i}" for i in range(80)]
        texts[2 * pair], texts[2 * pair + 1] = words[:60], words[20:]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(docs, words=1, percent=50).collect()}
    assert found == {i: i - i % 2 for i in texts}
