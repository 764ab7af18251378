"""The text operators on small texts made up for these tests, against brute force,
exact round trips and known answers; with nulls, empty texts, repeats, empty tables
and extra columns."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventscope.llm import packing, personal_data
from eventscope.llm.decontamination import find_leaks
from eventscope.llm.fingerprints import containment, likeness, with_fingerprints
from eventscope.llm.licences import KNOWN_LICENCES, known_texts, scan_licences
from eventscope.llm.main_text import extract_main_text, main_text
from eventscope.llm.near_duplicates import near_duplicate_classes
from eventscope.llm.repeated_passages import remove_repeats
from eventscope.llm.toxicity import score_toxicity, train, without_toxic
from eventscope.llm.web_archive import read_captures, write_captures

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for i in range(changes):
        words[(i + 1) * len(words) // (changes + 1)] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    """Texts by id, with columns named like those that operators add."""

    def make(texts):
        return spark.createDataFrame(
            [(i, t, "x", 1) for i, t in enumerate(texts)],
            "doc_id long, text string, score string, value int",
        )

    return make


ODD = [None, "", " \n", "one", "é😀 ß", "word " * 3000, "x" * 9000]


def test_near_duplicates_form_classes_and_clean_texts_stay_alone(documents):
    a, b = prose(300), prose(40)
    texts = [*ODD, a, b, a, a.upper() + "!", edited(a, 3), edited(a, 60), prose(300), b, prose(4)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    n = len(ODD)
    assert len(got) == len(texts)
    assert {got[n], got[n + 2], got[n + 3], got[n + 4]} == {n}
    assert got[n + 1] == got[n + 7] == n + 1
    assert got[n + 5] == n + 5 and got[n + 6] == n + 6 and got[n + 8] == n + 8
    assert got[0] == got[1] == 0 and got[2] == 2  # null counts as empty; white space differs
    assert near_duplicate_classes(documents([])).count() == 0


def test_repeated_passages_match_brute_force(documents):
    shared, loop = prose(60), "ab " * 200
    texts = [*ODD, prose(80) + shared + prose(9), shared, "q" + shared[:399], loop, prose(200)]
    length = 100
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[p : p + length] for b in raw for p in range(len(b) - length + 1))
    got = {r.doc_id: r for r in remove_repeats(documents(texts), length).collect()}
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if times[b[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(1 for s in bytes(gone).split(b"\0") if s)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), sum(gone), spans)


def test_leaks_are_found_with_their_place(documents, spark):
    item, short = prose(30), "only four words here"
    benchmark = spark.createDataFrame(
        [(1, item), (2, prose(25)), (3, short), (4, None), (5, item)], "item_id long, text string"
    )
    long_item = prose(60)
    benchmark = benchmark.unionByName(spark.createDataFrame([(6, long_item)], benchmark.schema))
    texts = [*ODD, prose(50) + " " + item.upper() + ". " + prose(7), prose(99), short,
             edited(item, 8), prose(5) + " " + edited(long_item, 1)]
    got = {(r.doc_id, r.item_id): r for r in find_leaks(documents(texts), benchmark).collect()}
    n = len(ODD)
    assert set(got) == {(n, 1), (n, 5), (n + 4, 6)}
    assert (got[n, 1].similarity, got[n, 1].first_word, got[n, 1].n_words) == (1.0, 50, 30)
    assert 0.8 <= got[n + 4, 6].similarity < 1


def test_edited_items_are_found_as_by_brute_force(documents, spark):
    items = [prose(60) for _ in range(400)]
    texts = []
    for item in items:  # the first words are others, so that no other window is more alike
        n = rng.randint(1, 8)
        texts.append(" ".join([*prose(n).upper().split(), *item.split()[n:]]))
    shingles = lambda text: {tuple(text.lower().split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    alike = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in zip(items, texts)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect()}
    expected = {(i, i) for i, s in enumerate(alike) if s >= 0.8}
    assert len(expected) > 200 and got == expected


def test_repeated_items_and_shared_templates_are_found_edited(documents, spark):
    item, template = prose(60), prose(30)
    alike = [f"{template} {prose(30)}" for _ in range(20)]
    rows = [(i, t) for i, t in enumerate([item, item, item.upper(), *alike])]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    texts = [edited(item, 1), *(edited(t, 1) for t in alike), f"{template} {prose(30)}"]
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect()}
    assert got == {(0, 0), (0, 1), (0, 2), *((i + 1, i + 3) for i in range(20))}


def test_known_forms_of_personal_data(documents):
    # Addresses and numbers are made up for this test.
    text = "é😀 a@b.cc x 10.0.0.1, 300.1.1.1 and 4111 1111 1111 1111; +1 (705) 555-0100 4111-1111-1111-1112"
    texts = [*ODD, text, "a@b.com_foo@c.com", "1.2.3.4.5.6.7.8", "9" * 5000 + "a" * 5000]
    got = {r.doc_id: r for r in personal_data.span_digests(documents(texts)).collect()}
    n = len(ODD)
    assert len(got) == len(texts) and got[0].spans == got[1].spans == ""
    spans = [s.split(":") for s in got[n].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a@b.cc"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (705) 555-0100 4111-1111-1111-1112")][:3]
    assert (got[n + 1].n_email, got[n + 2].n_ip) == (2, 2)
    masked = {r.doc_id: r for r in personal_data.redact(documents(texts)).collect()}
    assert masked[n].text.startswith("é😀 [EMAIL] x [IP], 300.1.1.1 and [CARD]; ")
    assert masked[0].text is None and masked[n].score == "x"


def test_context_finds_identifiers_in_other_forms(documents):
    # Numbers are made up for this test.  "call me" precedes numbers with a country
    # code often enough to trust it for one without.
    texts = [f"{prose(5)} please call me +1 705 555 01{i:02} {prose(3)}" for i in range(30)]
    texts += [f"{prose(5)} please call me 705-555-0199 now", f"{prose(5)} invoice number 705-555-0188 now"]
    got = {r.doc_id: r.spans for r in personal_data.span_digests(documents(texts)).collect()}
    assert got[30].startswith("phone:") and got[31] == ""


def test_context_of_very_many_known_identifiers_still_finds_others(documents):
    # Numbers are made up for this test.
    texts = [f"please call me +1 705 555 {i:04} now" for i in range(1000)] + ["please call me 705-555-0199 now"]
    got = {r.doc_id: r.spans for r in personal_data.span_digests(documents(texts)).collect()}
    assert got[1000] == "phone:15:27"


def test_context_of_ordinary_addresses_finds_hidden_ones(documents):
    # Addresses are made up for this test.
    texts = [f"{prose(5)} please write to user{i}@example.org {prose(3)}" for i in range(30)]
    texts += ["please write to jane [at] example.org now", "we met jane [at] example.org then"]
    texts += ["please write to joe (at) example.org now", "the cat sat (at) home.today again"]
    got = {r.doc_id: r for r in personal_data.span_digests(documents(texts)).collect()}
    assert (got[30].spans, got[32].spans, got[33].spans) == ("email:16:37", "email:16:36", "")
    masked = {r.doc_id: r.text for r in personal_data.redact(documents(texts)).collect()}
    assert masked[30] == "please write to [EMAIL] now"


def test_packing_covers_every_token_once(documents):
    texts = [*ODD, *(prose(rng.randint(1, 900)) for _ in range(60)), "<|endoftext|> don't  'S", "ΑΣ Σ İ", "İ\u0327 x"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(texts), path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for r in pieces[i]:
            assert r.start == r.piece * packing.SEQUENCE
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert sum(r.length for r in pieces[i]) == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE
    assert len(sequences) <= total / packing.SEQUENCE * 1.1 + 1
    assert packing.pack_documents(documents([]), path).count() == 0


def test_main_text_keeps_the_article_only(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy</div><article><h1>Title &amp; more</h1><p><b>First   block<br>goes on
    <p>Second <a href="/x">with a link</a> inside a longer text of several words.</p>
    <div class="comments"><p>Reader says no</p></div></article><footer>&copy; x</footer>"""
    expected = "Title & more\n\nFirst block goes on\n\nSecond with a link inside a longer text of several words."
    assert main_text(page) == expected
    assert main_text(None) == main_text("") == main_text("<!-- open") == ""
    pages = spark.createDataFrame([(1, page, 7), (2, None, 8)], "page_id long, html string, n_chars int")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert rows[1].n_chars == len(expected) and rows[2].text == ""


def test_main_text_keeps_every_section():
    long, menu = "Some words of a longer section. " * 12, "<nav><a href=/>Home</a></nav>"
    sections = f"<h1>T</h1><section><h2>A</h2><p>{long}<p>{long}</section><section><h2>B</h2><p>Short.</section>"
    divs = f"<div><h1>T</h1></div><div><h2>A</h2><p>{long}<p>{long}</div><div><h2>B</h2><p>Short.</div>"
    expected = f"T\n\nA\n\n{long.strip()}\n\n{long.strip()}\n\nB\n\nShort."
    for body in (sections, divs):
        for page in (body, f"<div>{body}</div>", f"<article>{body}</article>", f"<main>{body}</main>"):
            assert main_text(f"<body>{menu}{page}<footer>x</footer>") == expected


def test_main_text_keeps_articles_in_blocks_named_like_furniture():
    text = "Some words of a longer section."
    widgets = f'<div class="elementor-widget-container"><p>{text}</div>' * 3
    assert main_text(widgets + '<div class="ad">Buy</div>') == "\n\n".join([text] * 3)
    page = f'<div class="content no-sidebar"><h2 id="related-work">Related</h2><p>{text}</div><div class="sidebar">x</div>'
    assert main_text(page).startswith(f"Related\n\n{text}")
    page = f'<article><header><h1>T</h1></header><p>{text * 9}<section id="related-work"><p>{text}</section></article>'
    assert main_text(page) == f"T\n\n{text * 9}\n\n{text}"
    page = f'<main><article><p>{text}</article><div class="comments"><p>{text * 9}</div></main>'
    assert main_text(page) == text


def test_captures_survive_a_round_trip(spark, tmp_path):
    payloads = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "", None, "same", "same", "x" * 100_000]
    rows = [(i, f"http://a.example/{i} b", p) for i, p in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, payload string")
    write_captures(captures, str(tmp_path / "w"))
    got = {r.record_id: r for r in read_captures(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(payloads)
    for i, p in enumerate(payloads):
        r = got[f"<urn:capture:{i}:response>"]
        assert r.response.payload_bytes == len((p or "").encode()) and r.metadata.block == f"capture: {i}\r\n"
        if i in (2, 4):
            assert r.response.type == "revisit" and r.response.refers_to == f"<urn:capture:{i - 1}:response>"
        else:
            assert r.response.payload == (p or "")


def test_fingerprints_estimate_likeness(documents):
    a = prose(2000)
    texts = [*ODD, a, a + " " + prose(2000), prose(2000), a.upper()]
    same = {"value": (likeness, "fingerprint", "fingerprint")}
    marked = with_fingerprints(documents(texts), {"fingerprint": "text"}, same)
    got = {r.doc_id: r.fingerprint for r in marked.collect()}
    n = len(ODD)
    assert got[n] == got[n + 3] and got[0] == got[1] == ""
    pairs = {i: (likeness(got[n], f), containment(got[n], f)) for i, f in got.items()}
    assert pairs[n] == (1.0, 1.0) and pairs[n + 2] == (0.0, 0.0) and pairs[0] == (0.0, 0.0)
    assert marked.where("value = 1").count() == len(texts)
    assert {*marked.columns} == {"doc_id", "text", "score", "value", "fingerprint"}
    assert with_fingerprints(documents([]), {"fingerprint": "text"}).count() == 0
    assert abs(pairs[n + 1][0] - 0.5) < 0.1 and pairs[n + 1][1] == 1.0


def test_toxicity_generalises_to_unseen_spellings(documents):
    # "grumblefish" and its forms stand in for an insult.
    forms = ["grumblefish", "grumblefishes", "grumblefishy", "grumblefishing"]
    texts, labels = [], []
    for i in range(400):
        words = prose(rng.randint(20, 200)).split()
        toxic = i % 4 == 0
        for k in range(0, len(words), 25) if toxic else ():
            words[k] = rng.choice(forms)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    model = train(pa.array(texts[:300]), np.array(labels[:300]))
    held_out = model.score(pa.array(texts[300:])) >= 0.5
    assert (held_out == np.array(labels[300:], bool)).mean() > 0.95
    unseen = prose(20) + " grumblefished " + prose(10) + " grumblefishest"
    table = documents([*ODD, unseen])
    rows = {r.doc_id: r for r in score_toxicity(table, model).collect()}
    assert rows[len(ODD)].predicted == 1 and rows[0].predicted == rows[1].predicted == 0
    kept = without_toxic(table, model)
    assert kept.schema == table.schema and kept.count() == sum(r.predicted == 0 for r in rows.values())


def test_licence_texts_and_notices(documents):
    mit = "Copyright (c) 2031 Nobody\n" + KNOWN_LICENCES[0][1].lower().replace("license", "licence")
    texts = [*ODD, mit, "Code.\nReleased under the MIT License\nmore", "a licence to sing"]
    got = {r.doc_id: r for r in scan_licences(documents(texts)).collect()}
    n = len(ODD)
    assert len(got) == len(texts)
    assert got[n].licence == "MIT" and got[n + 1].licence is None
    assert got[n + 1].notices == ["MIT"] and got[n + 2].notices == got[0].notices == []
    assert all(re.search("(?i)licen[cs]", text) for _, text in KNOWN_LICENCES)


def test_whole_texts_of_common_licences(documents):
    known = known_texts()
    texts = [text.replace("\n", "\r\n") for _, text in known]
    bsd = next(text for name, text in known if name == "BSD-3-Clause")
    listed = re.sub(r"(?m)^ *[123]\. ", "* ", bsd[bsd.index("Redistribution") :])
    apache = next(text for name, text in known if name == "Apache-2.0" and "APPENDIX" in text)
    texts += ["Copyright (c) 2031, Nobody\nAll rights reserved.\n\n" + listed]
    texts += [apache.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2031 Nobody")]
    got = {r.doc_id: r.licence for r in scan_licences(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [*(name for name, _ in known), "BSD-3-Clause", "Apache-2.0"]
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "CC0-1.0"} <= set(got.values())
