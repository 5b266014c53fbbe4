"""Each operator against the tokenizer library, an exact round trip or a brute-force version, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecheck.llm import decontamination, id_grammar, language, main_text, mixing, near_copies, quality, text_digests, token_counts, token_files, warc, word_transducer
from lakecheck.llm.texts import new_shared_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_tokens int, size int, row int"
PARTS = ["a", "Bo", " ", "  ", "\n", "\r\n", "\t", "'s", "é", "é", "\xa0", " ", "12", "!?", "<|endoftext|>", "日本", "\x1c", "\x85", "don't", "ß", "🙂"]


def invented_texts(n: int) -> list[str | None]:
    """Random strings made up for these tests, with null, empty, blank, repeated and one very long text."""
    draw = random.Random(7)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 60))) for _ in range(n)]
    return [None, "", " \n ", "word", "word", "Same words again and again. " * 60_000, *texts]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with columns whose names the operators also use."""
    rows = [(k, text, None, [None, "x", "y"][k % 3], 1, 2, 3) for k, text in enumerate(invented_texts(150))]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def library(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_are_those_of_the_library(documents):
    path, tokenizer = library("word_bpe_49k.json")
    texts = texts_of(documents)
    got = {r.doc_id: r for r in token_counts.count_tokens(documents, path, limit=20).collect()}
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (got[k].n_tokens, got[k].n_bytes, got[k].over_limit) == (n, len(text.encode()), n > 20), repr(text[:80])


def test_token_files_round_trip_in_the_order_of_doc_id(spark, documents):
    path, tokenizer = library("byte_bpe_50k.json")
    manifest = token_files.write_token_files(documents, path, new_shared_folder(spark, "t"), end_id=2, shard_bytes=2_000)
    got = sorted(token_files.read_token_files(manifest).collect())
    start = 0
    for (k, text), row in zip(sorted(texts_of(documents).items()), got, strict=True):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (k, start, len(ids), zlib.crc32(ids.tobytes())), repr(text[:80])
        start += len(ids)


def test_compressed_ids_decode_from_any_place():
    draw = np.random.default_rng(1)
    texts = [np.tile(draw.integers(0, 5, draw.integers(0, 9)), draw.integers(0, 40)) for _ in range(60)]
    ids, sizes = np.concatenate(texts).astype(np.uint32), np.array([len(t) for t in texts])
    shard = id_grammar.Shard.from_bytes(id_grammar.compress(np.arange(60), ids, sizes, vocabulary=10).to_bytes())
    assert len(shard.symbols) < len(ids) / 2
    for k, text in enumerate(texts):
        a, b = sorted(draw.integers(0, len(text) + 1, 2).tolist())
        assert shard.decode(k).tolist() == text.tolist()
        assert shard.decode(k, start=a, stop=b).tolist() == text[a:b].tolist()


@pytest.mark.parametrize("vocabulary", [10, 65_530, 200_000])
def test_texts_that_occur_many_times_end_as_one_symbol_each(vocabulary):
    rng = np.random.default_rng(3)
    text, run = rng.integers(0, vocabulary, 3000), np.full(3000, 7)
    ids, sizes = np.concatenate([text, run] * 100), np.array([3000, 3000, 0] * 100)
    raw = id_grammar.compress(np.arange(300), ids, sizes, vocabulary).to_bytes()
    shard = id_grammar.Shard.from_bytes(raw)
    assert all((shard.decode(k) == x).all() for k, x in ((0, text), (1, run), (297, text), (298, run))) and len(shard.decode(299)) == 0
    assert (shard.decode(297, start=700, stop=1900) == text[700:1900]).all()
    assert len(shard.symbols) < 2000 and len(raw) < len(ids) / 5


def test_archives_round_trip_and_store_equal_payloads_once(spark):
    long, pages = "<p>payload</p>" * 20, {}
    rows = [(5, "http://a.example/\r\nx", long), (3, None, long), (9, "u", long), (4, "u", None), (6, "u", "short"), (7, "u", "short"), (8, "u", "é" * 80)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, new_shared_folder(spark, "w"), archive_bytes=400)).collect()}
    assert len(got) == len(rows) and all(r.intact for r in got.values())
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {5: 3, 9: 3}


def test_a_damaged_archive_is_noticed(tmp_path):
    record = warc.record_bytes(1, "u", b"payload", hashlib.sha256(b"other").hexdigest(), None, "2026-01-01T00:00:00Z")
    path = tmp_path / "a.warc.gz"
    path.write_bytes(record * 2)
    with path.open("rb") as file:
        assert [warc.describe_record(*r)["intact"] for r in warc.read_records(file)] == [False, False]
    path.write_bytes(record + record[:40])
    with path.open("rb") as file, pytest.raises(ValueError):
        list(warc.read_records(file))


def test_digests_tell_edited_texts_from_others(spark):
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(120)) for _ in range(40)]
    rows = [(k, t, t[:500] + texts[k - 1][:200], texts[k - 1]) for k, t in enumerate(texts)] + [(98, None, "", "x"), (99, "ab", "ab", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    pairs = {"near_edited": ("text", "edited"), "near_other": ("text", "other")}
    got = {r.doc_id: r for r in text_digests.compare_digests(frame, ["doc_id"], {"text": "fingerprint", "edited": "", "other": ""}, pairs).collect()}
    assert all(got[k].near_edited > 0.4 > 0.25 > got[k].near_other for k in range(40))
    assert (got[98].fingerprint, got[98].near_edited, got[98].near_other, got[99].near_edited, got[99].near_other) == ("", 1.0, 0.0, 1.0, 0.0)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(5)
    rows = [(k, "w " * draw.randint(1, 30), ["a", "b", "c", None][min(k % 7, 3)]) for k in range(4_000)] + [(9_999, None, "empty")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"size": F.lit("x"), "copies": F.lit("y"), "row": F.lit(0)})
    plan = mixing.plan_mix(documents, F.struct("doc_id", "source")).cache()
    by = {r.source: r for r in plan.groupBy("row.source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.expr("copies * size")).alias("taken")).collect()}
    assert sum(r.target for r in by.values()) == pytest.approx(1.5 * sum(r["size"] for r in by.values()))
    assert all(r.target <= 2 * r["size"] and abs(r.taken - r.target) <= 60 for r in by.values())
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_language_is_learnt_from_the_other_documents(spark):
    # Syllables made up for three invented languages.
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "eit"], "cc": ["ña", "rro", "ción"]}
    draw = random.Random(2)
    rows = [(k, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(12)), lang) for k, lang in enumerate(draw.choices(list(syllables), k=240))]
    documents = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.train(documents.where(~language.held_out()))
    found = documents.where(language.held_out() | (F.col("doc_id") >= 900)).withColumn("p", language.predicted(spark, model, F.col("text"))).collect()
    assert all(r.p.lang == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.p.score <= 1 for r in found)
    assert language.train(documents.where("false")) is None


def test_quality_grades_are_learnt_in_order(spark):
    # Good texts, texts with signs after words, and texts with one word that stands for abuse; all made up.
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    make = [lambda: [*(word() for _ in range(30)), "vile"], lambda: [word() + "###" for _ in range(30)], lambda: [word() for _ in range(30)]]
    rows = [(k, " ".join(make[k % 3]()) + ".", k % 3) for k in range(600)]
    model = quality.train(spark.createDataFrame(rows[:450], "doc_id long, text string, grade int"), levels=3)
    tails = model.tails([r[1] for r in rows[450:]])
    assert (tails[:, 0] >= tails[:, 1]).all()
    assert np.mean((tails >= 0.5).sum(1) == [r[2] for r in rows[450:]]) > 0.95
    assert model.tails([]).shape == (0, 2) and model.tails([""]).shape == (1, 2)


PAGE = "<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Cookies<div>x</div></div>%s<footer>&copy; us</footer></body>"


def test_main_text_of_marked_and_unmarked_pages(spark):
    shared = "<div>Read more of our fine articles every single day</div>"
    rows = [
        (1, "http://h.example/1", PAGE % "<article><h1>A &amp; B</h1><p>one\n  two<br>three<p><b>four</b>th</p><div class='comments'>me too</div></article>"),
        (2, "http://h.example/2", PAGE % f"{shared}<p>The first story</p>"),
        (3, "http://h.example/3", PAGE % f"<p>The second story</p>{shared}"),
        (4, "http://other.example/", PAGE % shared),
        (5, None, None),
        (6, "x", "<p>cut <script>var a = '<p>'"),
        (7, "http://h.example/7", PAGE % f"<p>The third story</p>{shared}"),
        (8, "http://h.example/8", PAGE % f"{shared}<p>The fourth story</p>"),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A & B\none two three\nfourth", 2: "The first story", 3: "The second story", 4: "Read more of our fine articles every single day", 5: "", 6: "cut", 7: "The third story", 8: "The fourth story"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='content no-sidebar'><article class='post comments-open'><p>Story</p></article></div>", "Story"),
        ("<div class='sidebar'><article class='share'><p>A whole story</p><div id='comments'>me too</div></article></div>", "A whole story"),
        ("<form id='page'><nav>Menu</nav><main><p>Story</p></main></form>", "Story"),
        ("<form id='page'><h1>Title</h1><p>Story</p></form>", "Title\nStory"),
        ("<main><p>A long story</p><div class='comments-area'><article>Me too</article></div></main>", "A long story"),
        ("<article><p class='notice'>Cookies<p>One<ul><li class='ad'>Buy<li>Two</ul><table><tr><td class='ad'>Buy<td>Three<tr><td>Four</table>Five</article>", "One\nTwo\nThree\nFour\nFive"),
        ("<div><article><div>One</div></div><p>Two</article>", "One\nTwo"),
        ("<head><title>t</title><p>Text", "Text"),
    ],
)
def test_only_places_beside_the_article_are_set_aside(page, text):
    found = list(main_text.blocks(page))
    assert "\n".join([t for place, t in found if place == "article"] or [t for place, t in found if place == "other"]) == text


def test_pages_without_an_article_element_keep_what_only_some_pages_share(spark):
    # Words made up for the test.
    draw = random.Random(6)
    story = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    twice, phrase, menu = story(), "at the end of the day it was", "All rights reserved by the owners of this fine site"
    own = [f"{story()} {phrase} {story()}" for _ in range(6)]
    rows = [(k, f"http://h.example/{k}", f"<h2>Results</h2><p>{text}</p><div>{menu}</div>") for k, text in enumerate(own)]
    rows += [(k, f"http://h.example/{k}", f"<p>{twice}</p><div>{menu}</div>") for k in (6, 7)]
    rows += [(k, f"http://two.example/{k}", f"<h1>A title</h1><p>{twice}</p><p>{k}</p>") for k in (8, 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {k: f"Results\n{text}" for k, text in enumerate(own)} | {6: twice, 7: twice} | {k: f"A title\n{twice}\n{k}" for k in (8, 9)}


def plain_simhash(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_those_of_the_definition(documents):
    texts = texts_of(documents)
    for row in near_copies.fingerprints(documents).collect():
        if len(texts[row.doc_id]) < 10_000:
            assert row.fingerprint & (1 << 64) - 1 == plain_simhash(texts[row.doc_id])


@pytest.mark.parametrize("n", [200, 600])
def test_no_link_between_fingerprints_is_lost(spark, n):
    """A dense cluster (over 256 values in one entry when n is 600), chains, and scattered values."""
    draw = random.Random(n)
    values = {draw.getrandbits(64) for _ in range(n)} | {0xABCDEF << 16 | v for v in draw.sample(range(1 << 12), n)}
    for _ in range(n):
        values.add(draw.choice(sorted(values)) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    values = sorted(values)
    root = {v: v for v in values}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    steps = [1 << b for b in range(64)]
    for v in values:
        for step in [*steps, *(a | b for a, b in combinations(steps, 2))]:
            if v < v ^ step and v ^ step in root:
                root[find(v ^ step)] = find(v)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = [(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in near_copies.near_links(frame).collect()]
    assert all(find(a) == find(b) for a, b in links)
    again = {v: v for v in values}
    root, wanted = again, {v: find(v) for v in values}
    for a, b in links:
        root[find(a)] = find(b)
    assert len({find(v) for v in values}) == len(set(wanted.values()))


def test_near_copy_groups_of_odd_rows(spark, documents):
    got = near_copies.near_copy_groups(documents).collect()
    assert len(got) == documents.count()
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[3] == groups[4]
    assert near_copies.near_copy_groups(documents.where("false")).count() == 0


def test_leaks_with_other_numbers_and_names_are_found(spark):
    item = "A train leaves Lisbon at 9 and travels 120 km to Porto before it returns to Lisbon with 40 people on board"
    changed = item.replace("Lisbon", "Madrid").replace("Porto", "Sevilla").replace("120", "95").replace("40", "7")
    mixed = item.replace("Lisbon", "Madrid", 1)
    other = "Nothing here has to do with trains but it is long enough to have a number of windows of its own"
    rows = [(1, f"Before. {item} after that."), (2, f"{other}. {changed}."), (3, mixed), (4, other), (5, None), (6, ""), (1, f"Before. {item} after that.")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, hash int")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()) == [(1, 1), (2, 1)]
    assert decontamination.find_leaks(documents, benchmark.where("false")).count() == 0


def test_leaks_with_other_names_at_the_start_of_sentences_are_found(spark):
    item = "Ann has 5 red apples. Ann gives 2 of them to Bob. How many apples does Ann have left?"
    rows = [(1, item.replace("Ann", "Eve")), (2, "So. " + item.replace("Ann", "Eve").replace("5", "9")), (3, "Ann has a dog. Bob gives it to Eve. How many dogs does Ann have left?")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.share) for r in decontamination.find_leaks(documents, benchmark).collect()) == [(1, 1.0), (2, 1.0)]


def test_a_changed_word_at_the_start_of_a_sentence_is_no_wrong_name(spark):
    words = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    item = f"The {words}. The {words}. The {words}."
    documents = spark.createDataFrame([(1, item.replace("The", "This", 1))], "doc_id long, text string")
    assert decontamination.find_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 1


def test_short_items_are_found_inside_long_texts(spark):
    items = {1: "What colour is the sky today?", 2: "Who wrote Hamlet?", 3: "Paris", 4: "Is Bo older than Cy?", 5: "12 kg"}
    around = "Some words that stand before it, number 12 {} and then others that follow without an end"
    rows = [(k, around.format(text)) for k, text in items.items()] + [(6, around.format("nothing")), (7, "Paris"), (8, around.format("What colour is the sea today?"))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect())
    assert found == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (7, 3)]


def test_leaks_with_names_of_several_words_and_number_words_are_found(spark):
    # Questions made up for this test.
    items = {
        1: "A train leaves New York at noon and comes back to New York at night. How long was it away from New York that day?",
        2: "Tom has seven apples and eats two apples every day. How many apples are left for Tom after three days have gone by?",
        3: "Anna Maria Lopez, Ben Carter and Li Wei",
    }
    rows = [
        (1, "Once more: " + items[1].replace("New York", "Rome")),
        (2, items[2].replace("seven", "nine").replace("two", "4").replace("Tom", "Mary Ann")),
        (3, f"The winners were {items[3]} as we heard"),
        (4, "A train leaves the station at noon. Tom has seven apples and a dog. Anna Maria Lopez was there."),
        (5, items[1].replace("New York", "Rome", 1).replace("New York", "Los Angeles", 1)),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()) == [(1, 1), (2, 2), (3, 3)]


def test_language_is_learnt_from_rows_without_an_id_too(spark):
    # Words made up for two invented languages; every other row has no id.
    rows = [(None if k % 4 < 2 else k, f"{['kalo mika', 'schung eit'][k % 2]} {k}", ["aa", "bb"][k % 2]) for k in range(2_000)]
    documents = spark.createDataFrame([*rows, *[(None, "kalo", "aa")] * 500], "doc_id long, text string, lang string")
    assert language.draw_sample(documents, {"aa": 1_500, "bb": 1_000}, 100).count() < 300
    assert language.train(documents, rows_per_language=100).languages == ["aa", "bb"]


def test_long_words_that_hash_alike_keep_their_own_tokens():
    # Made-up words of a and b in the order of the Thue-Morse sequence, and the same with both letters
    # exchanged: their polynomial hashes modulo 2**64 are equal for every odd factor.
    order = [bin(k).count("1") % 2 for k in range(2048)]
    words = ["".join("ab"[bit ^ flip] for bit in order) for flip in (0, 1)]
    data = np.frombuffer(" ".join([*words, "a", "b", words[0]]).encode(), np.uint8)
    known = word_transducer.WordTransducer(lambda found: [[ord(w.strip()[0]), len(w.strip())] for w in found])
    found = [known.tokens(count, first).tolist() for _, count, first in known.blocks(data, np.array([0]))]
    assert sum(found, []) == [97, 2048, 98, 2048, 97, 1, 98, 1, 97, 2048]


@pytest.mark.parametrize("page", ["<a " * 300_000, "<!" * 300_000, '<p ">' * 100_000, "<script>" + "</script " * 100_000])
def test_broken_markup_takes_linear_time(page):
    begun = time.monotonic()
    list(main_text.blocks(page))
    assert time.monotonic() - begun < 5


@pytest.mark.parametrize("name", ["related-posts", "newsletter-signup", "ad-slot", "adsbygoogle", "post-comments", "discussion", "cookie-message", "share-this"])
def test_common_names_of_places_beside_the_article(name):
    page = f'<article><p>Text</p><div class="{name}"><p>Other</p></div><p class="post-body"">More</p></article>'
    assert list(main_text.blocks(page)) == [("article", "Text"), ("aside", "Other"), ("article", "More")]


def test_a_sentence_on_few_pages_of_a_small_host_stays(spark):
    shared = "<p>The mill by the river was built long before the first war began.</p>"
    pages = [(k, "http://a/x", f"<body><p>Page {k} has words {k * 7} of its own {k * 13}.</p>{shared if k else ''}</body>") for k in range(3)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sum("mill by the river" in r.text for r in found.collect()) == 2


def test_items_and_texts_that_repeat_their_windows_take_seconds(spark):
    # Made-up text of one sentence again and again; in the second one the name stands for another each time.
    phrase = "and then {} walks to the old mill with 5 bags of corn"
    item = " ".join([phrase.format("Ann")] * 15)
    rows = [(1, " ".join([phrase.format("Eve")] * 5000)), (2, " ".join(phrase.format(f"X{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}") for k in range(5000)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    began = time.monotonic()
    assert [tuple(r) for r in decontamination.find_leaks(documents, benchmark).collect()] == [(1, 1, 1.0)]
    assert time.monotonic() - began < 20


def test_places_found_are_those_of_comparing_every_alignment():
    rng = np.random.default_rng(5)

    def windows(n: int, names: int) -> decontamination.Windows:
        kind = rng.integers(1, 6, n)
        values = np.zeros((n, decontamination.WINDOW), np.int64)
        values[:, :2] = rng.integers(1, names + 1, (n, 2)) * (kind[:, None] > 2)
        return decontamination.Windows(np.sort(rng.integers(0, n, n)).astype(np.int32), rng.random(n) < 0.3, kind, values)

    def plainly(item, text) -> int:
        found = set()
        for shift in range(-len(item.place), len(text.place)):
            hits = [(i, t) for i in range(len(item.place)) for t in range(len(text.place)) if text.place[t] - item.place[i] == shift and item.hash[i] == text.hash[t]]
            pairs = lambda hits: {p for i, t in hits for p in zip(item.values[i].tolist(), text.values[t].tolist())}
            sure, every = pairs([(i, t) for i, t in hits if not item.guessed[i] and not text.guessed[t]]), pairs(hits)
            if len(sure) == len({a for a, _ in sure}):
                several = {a for a, _ in every if sum(a == x for x, _ in every) > 1}
                found |= {int(item.place[i]) for i, t in hits if not (item.guessed[i] or text.guessed[t]) or not several & set(item.values[i].tolist())}
        return len(found)

    for _ in range(60):
        item, text = windows(int(rng.integers(1, 12)), 2), windows(int(rng.integers(1, 30)), 2)
        assert decontamination.places_found(item, text, shifts_at_once=4) == plainly(item, text)
