"""Search, packing, records, scoring, extraction, chats and revisits on invented rows."""

import datetime as dt
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metaloom.llm import chat, decontaminate, extraction, packing, quality, records, revisits
from metaloom.llm.blocks import page_blocks
from metaloom.llm.tokens import WordEncoder

DOCS = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_contamination_equals_brute_force(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("ab cd ef gh Ij é1".split())
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 5, 6, 9, 0])] + [(7, None), (0, "zz")]
    docs = [(i, "-".join(word() for _ in range(60))) for i in range(12)] + [(50, None), (51, ""), (52, "!")]
    expected = {}
    for doc, text in docs:
        words, hit, found = decontaminate.words((text or "").encode()), set(), set()
        for item, said in items:
            wanted = decontaminate.words((said or "").encode())
            for i in range(max(1, len(wanted) - 3) if wanted else 0):
                window = wanted[i:i + 4]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(found))
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    for block_bytes in (1 << 20, 40):
        rows = decontaminate.find_contamination(*frames, window=4, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == expected


def test_repeated_items_take_no_room_in_a_block(spark, monkeypatch):
    built, build = [], decontaminate.build_index
    monkeypatch.setattr(decontaminate, "build_index", lambda *a: built.append(a) or build(*a))
    docs = spark.createDataFrame([(1, "x alpha beta"), (2, "gamma")], DOCS)
    items = spark.createDataFrame([(9, "alpha beta")] * 50, "item_id bigint, text string")
    rows = decontaminate.find_contamination(docs, items, block_bytes=20).collect()
    assert {r.doc_id: r.item_ids for r in rows} == {1: ["9"], 2: []} and len(built) == 1


def test_near_words_in_another_order_are_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "delta x gamma beta alpha"), (2, "alpha " + "x " * 30 + "beta gamma delta")], DOCS)
    items = spark.createDataFrame([(9, "alpha beta gamma delta")], "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontaminate.find_contamination(docs, items).collect()}
    assert rows[1].near_item_ids == ["9"] and not rows[1].contaminated and rows[2].near_item_ids == []


def test_bins_hold_all_pieces_and_shrink():
    sizes = np.array([8192, 5000, 3000, 190, 2, 2048, 1, 1, 4000])
    bins = packing.pack(sizes)
    assert sorted(i for _, members in bins for i in members) == list(range(len(sizes)))
    for capacity, members in bins:
        used = sizes[members].sum()
        assert used <= capacity and capacity == min(c for c in packing.CAPACITIES if c >= used)


def test_a_piece_goes_where_least_room_is_left():
    assert packing.pack(np.array([120, 110, 85, 4]), (200,)) == [(200, [0]), (200, [1, 2, 3])]


def test_packing_places_every_token_once(spark):
    lengths = [(1, 20_000), (2, 5), (2, 5), (3, 0), (4, None), (None, 7), (2**60 + 1, 9000)]
    rows = packing.pack_documents(spark.createDataFrame(lengths, "doc_id bigint, n_tokens bigint"), block_pieces=3).collect()
    total = {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
    assert total == {1: 20_000, 2: 10, None: 7, 2**60 + 1: 9000}
    for number in {r.bin_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.bin_id == number), key=lambda r: r.bin_offset):
            assert r.bin_offset == end
            end += r.n_tokens
        assert end <= r.capacity


# Made-up texts with what tokenizers treat specially.
TEXTS = ["It's THE end, isn't it?", "", "naïve Ünïts ﬁ x y é", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 5000,
         "don't... 3.14*** (a) é!", "\x1c\x1f odd", "日本語 text", "İstanbul ΣΑΣ"]


def test_word_by_word_ids_equal_the_tokenizers_own(tokenizer):
    encoder, whole = WordEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in TEXTS * 2:
        assert (np.frombuffer(encoder.encode(text.encode()), encoder.dtype).tolist()
                == whole.encode(text, add_special_tokens=False).ids)


def test_records_round_trip_and_damage(spark, scratch, tokenizer):
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, None)]
    folder = f"{scratch}/records"
    records.write_records(spark.createDataFrame(docs, DOCS), folder, tokenizer)
    whole = Tokenizer.from_str(tokenizer)
    expected = sorted((-1 if i is None else i, whole.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in docs)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in records.read_records(spark, folder).collect()) == expected
    index = records.token_starts(records.index_records(spark, folder)).orderBy("start").collect()
    assert [r.start for r in index] == np.cumsum([0] + [r.n_tokens for r in index[:-1]]).tolist()
    one = index[3]
    content = Path(one.file.removeprefix("file:")).read_bytes()
    assert records.unframe(content, one.offset)[0] == one.doc_id
    with pytest.raises(ValueError):
        records.unframe(content[:one.offset + 14] + b"?" + content[one.offset + 15:], one.offset)


def test_views_of_documents_are_held_once():
    n = 2000
    batch = pa.record_batch([pa.array([b"text %d" % i for i in range(n)]), pa.array(["web"] * n), pa.array(["en"] * n)],
                            names=["text", "source", "lang"])
    tracemalloc.start()
    try:
        words, _ = quality._views(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * words.nbytes


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("the of and river stone house letter morning".split())
    good = lambda: " ".join(word() for _ in range(40)).capitalize() + "."
    poor = lambda: " ".join(word().upper() + rng.choice(["!!", "$$$"]) for _ in range(40))
    docs = [(i, good() if i % 3 else poor(), f"s{i % 5}", "en") for i in range(600)] + [(900, None, None, None)]
    frame = spark.createDataFrame(docs, DOCS + ", source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None)], "doc_id bigint, quality int")
    rows = {r.doc_id: r.kept for r in quality.score_quality(frame, labels).collect()}
    assert len(rows) == 601 and all(rows[i] == (i % 3 > 0) for i in range(300, 600))
    assert all(r.kept for r in quality.score_quality(frame, labels.limit(0)).collect())


# An invented page with everything that is not its article.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie notice"><p>We use cookies</p></div>
<article><h1>The  head&nbsp;line</h1><p>First &amp; <b>bold</b> text, quite long and full of words.<p>Second one.</p>
<div class="comments"><div class="comment"><p>Nice</p></div><div class="comment"><p>Bad</p></div></div></article>
<aside><div><p>Also read</p></div></aside><form class="newsletter"><p>Subscribe</p></form><footer>&copy; Us</footer>"""


def test_article_is_extracted(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<nav><a>x</a></nav>")],
                                  "page_id bigint, url string, html string")
    rows = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert rows[1] == "The head line\nFirst & bold text, quite long and full of words.\nSecond one."
    assert rows[2] == rows[3] == rows[4] == ""


def test_blocks_of_broken_markup():
    assert [b.text for b in page_blocks("a<p>b<!-- c --><br>d<script>e")] == ["a", "b d"]


@pytest.mark.parametrize("head", [
    "<head><title>T</title><meta charset=utf-8><style>p{}</style><body>",
    "<head><title>T</title><script>var a = '<p>';</script>",
    "<head><title>T</title><link rel=icon href=i></head><body>",
    "<head><title>T</title><noscript><img src=i></noscript><script src='a'/></head><body>",
    "<head><title>T</head><body>"])
def test_head_ends_without_its_end_tag(head):
    page = f"<!doctype html><html>{head}<article><p>One</p><script>w('<head></head>')</script><p>Two</article>"
    assert [(b.text, b.path[-1]) for b in page_blocks(page)] == [("One", "p"), ("Two", "p")]
    assert not any("head" in b.path for b in page_blocks(page))


def test_svg_that_closes_itself_is_empty():
    page = "<p>One <svg class='i' /> two</p><p>Three <svg><text>no</text></svg>four</p><svg/><p>Five"
    assert [b.text for b in page_blocks(page)] == ["One two", "Three four", "Five"]


def test_chat_events_fold_render_and_read_back(spark):
    said = "\\b <|end|> \\l <|turn|>"  # made up of the template's own marks
    events = [(1, 1, 1, "user", "delta", said), (1, 2, 2, "assistant", "delta", "draft"), (1, 3, 2, None, "regenerate", None),
              (1, 4, 2, None, "delta", "fi"), (1, 5, 2, None, "delta", said), (1, 5, 2, None, "delta", said),
              (1, 6, 3, "user", "delta", "old"), (1, 7, 3, None, "edit", "new"), (1, 8, 4, "assistant", "delta", None),
              (1, 9, 1, None, "seen", "x"), (2, 1, 1, None, "delta", "é")]
    log = spark.createDataFrame(events, "conv_id bigint, seq bigint, message bigint, role string, kind string, text string")
    rows = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(log))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", said), ("assistant", "fi" + said), ("user", "new"), ("assistant", "")]
    assert rows[1].learned_text == "fi" + said
    assert [tuple(t) for t in rows[2].turns] == [("", "é")] and rows[2].learned_text == ""


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    tag = lambda v: [("ETag", v), ("Content-Type", "html")]
    rows = [(1, "http://www.A.org/x/", at(1), "response", tag('"1"'), "one"),
            (2, "https://a.org:443/x?utm_source=f#top", at(2), "revisit", [("etag", 'W/"1"'), ("Content-Type", "?")], None),
            (3, "http://a.org/x", at(3), "response", tag('"2"'), "two"),
            (4, "http://a.org/x", at(4), "revisit", tag('"1"'), None),
            (5, "http://a.org/x", at(4), "revisit", None, None),
            (6, "http://b.org/", at(4), "revisit", tag('"1"'), None),
            (7, None, None, "revisit", None, None)]
    captures = spark.createDataFrame(rows, "capture_id bigint, url string, fetched_at timestamp, kind string, "
                                           "headers array<struct<name:string,value:string>>, payload string")
    found = {r.capture_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: r.outcome for i, r in found.items()} == {
        1: "full", 2: "resolved", 3: "full", 4: "changed", 5: "unvalidated", 6: "missing", 7: "missing"}
    assert found[2].payload == "one" and [tuple(h) for h in found[2].headers] == [("Content-Type", "html"), ("etag", 'W/"1"')]


@pytest.mark.parametrize("page, said", [
    ('<img alt="a > b" src=x>Text one', ["Text one"]),
    ("""<p title='x > y'>Two <a href="q?a>b">three</a> <b data-x = "<p>">four</b></p>""", ["Two three four"]),
    ('<script data-x="</b>">no</script>yes', ["yes"]), ("<p title=it's>don't</p>", ["don't"]),
    ('<object data="a>b">gone</object>left', ["left"]), ("<object data=x>still <p>here</p>", ["still", "here"]),
    ("a < b and c > d", ["a < b and c > d"])])
def test_tags_end_outside_of_quoted_values(page, said):
    assert [b.text for b in page_blocks(page)] == said
