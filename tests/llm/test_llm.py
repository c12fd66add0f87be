"""Corpus operators against brute force, exact round trips and odd rows.

All texts, chat turns and pages here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cuadra.llm import bpe, chat, exact_dedup, html_text, licenses, ngram_join, packing, quality, token_files, warc
from cuadra.llm.components import connected_components
from cuadra.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = ("the of and to in report claim policy branch number first second river mountain careful letter "
              "window paper machine garden winter summer yellow answer question market silver copper forest").split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = [draw.choice(VOCABULARY) + draw.choice(["", "", "", "s", "ed", ",", "."]) for _ in range(n)]
    return " ".join(w.capitalize() if i % 12 == 0 else w for i, w in enumerate(words))


def near(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = [prose(i, 60 + 40 * i) for i in range(12)]
    rows = list(enumerate(base))
    rows += [(100 + i, near(base[3], i, 1 + i % 5)) for i in range(40)]     # a group of near copies
    for i in range(24):                                                     # texts with an added or a cut passage
        whole, n = prose(50 + i, 120).split(), 17 + i % 2 * 6
        shorter = whole[:-n] if i % 4 < 2 else whole[:40] + whole[40 + n - 3:]
        rows += [(500 + i, " ".join(whole)), (600 + i, " ".join(shorter))]
    rows += [(200 + i, base[4].replace(" ", "  " if i % 2 else "\n")) for i in range(9)]  # copies but for white space
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "one two"), (304, "One  two"), (305, "x" * 50_000),
             (306, prose(9, 3)), (307, "Ünï çödé text <|endoftext|> \u0085 end"), (None, base[0])]
    return rows + [(5, base[5]), (5, base[5])]                               # repeated rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column whose name an operator might use itself.
    return spark.createDataFrame([(*r, "z") for r in texts], "doc_id long, text string, node string").repartition(5)


@pytest.fixture(scope="module")
def spec() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def grams(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, percent):
    sets = [grams(t, size) for _, t in texts]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    least = {r: min((texts[i][0] for i in range(len(texts)) if root[i] == r and texts[i][0] is not None), default=None)
             for r in root}
    wanted = sorted(((texts[i][0], len(s), least[root[i]]) for i, s in enumerate(sets)), key=str)
    found = ngram_join.near_duplicates(docs, size, percent).collect()
    assert sorted(map(tuple, found), key=str) == wanted


def test_prefix_tree_finds_what_counting_finds():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 60, 45).astype(np.uint64)) for _ in range(200)]
    for probe in sets[:20]:
        wanted = [i for i, s in enumerate(sets)
                  if 100 * len(np.intersect1d(s, probe)) >= 60 * len(np.union1d(s, probe))]
        assert sorted(ngram_join.walk_tree(probe, sets, 60)) == wanted


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_exact_copies(docs, texts):
    groups = collections.defaultdict(list)
    for doc_id, text in texts:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id or 0))
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(texts)
    assert sum(r.kept for r in found) == len(groups)
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in found:
        assert (r.keep_id, r.group_size) == (min(by_hash[r.text_sha256])[2], len(by_hash[r.text_sha256]))
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def encoded_texts(spec: str, texts: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(spec)
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts]


def numbers(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_encoding_and_decoding_equal_the_tokenizer(docs, texts, spec):
    tokenizer = Tokenizer.from_str(spec)
    wanted = [(i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in encoded_texts(spec, texts)]
    found = [(r.doc_id, numbers(r.ids), r.text) for r in bpe.decode(bpe.encode(docs, spec), spec).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_token_files_round_trip(spark, docs, texts, spec):
    catalog = token_files.write_token_files(bpe.encode(docs, spec), docs.select("doc_id"), new_run_dir(spark, "t"), 2)
    found = sorted(token_files.read_token_files(catalog).collect(), key=lambda r: r.start)
    wanted = [(i, [*ids, 2]) for i, ids in encoded_texts(spec, texts)]
    assert sorted(((r.doc_id, numbers(r.ids)) for r in found), key=str) == sorted(wanted, key=str)
    assert [r.doc_id for r in found][1:] == sorted(i for i, _ in texts if i is not None) and found[0].doc_id is None
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    assert {r.doc_id for r in token_files.read_token_files(catalog, [3, 301]).collect()} == {3, 301}


def test_a_damaged_token_file_is_refused(spark, docs, spec):
    catalog = token_files.write_token_files(bpe.encode(docs, spec), docs.select("doc_id"), new_run_dir(spark, "t"), 2)
    path = catalog.first().path.removeprefix("file://")
    with open(path, "r+b") as file:
        file.seek(20)
        file.write(b"\x00\xff\x00\xff")
    with pytest.raises(Exception, match="damaged|ZstdError|decompress"):
        token_files.read_token_files(catalog).collect()


def test_packing_keeps_every_id_once(docs, texts, spec):
    pieces = packing.pack_documents(bpe.encode(docs, spec), 256, 1).collect()
    sequences, total = collections.defaultdict(list), 0
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
        total += ends[-1]
    wanted = {i: [*ids, 1] for i, ids in encoded_texts(spec, texts)}
    assert total == sum(len(ids) + 1 for _, ids in encoded_texts(spec, texts))
    for p in pieces:
        assert numbers(p.ids) == wanted[p.doc_id][p.start:p.start + len(p.ids) // 4]
        assert p.doc_tokens == len(wanted[p.doc_id])


def test_differencing_gives_near_equal_windows():
    lengths = random.Random(4).choices(range(1, 700), k=400)
    groups = packing.fill_windows(lengths, 2048)
    assert sorted(i for g in groups for i in g) == list(range(400))
    sums = [sum(lengths[i] for i in g) for g in groups]
    assert max(sums) <= 2048 and max(sums) - min(sums) < 100


def test_quality_measures_equal_brute_force(spark, docs, texts):
    texts = [*texts, (400, "a b c d e " * 30), (401, "line one\nline one\n\nline one\n"), (402, "### | $$$ && " * 9)]
    rows = spark.createDataFrame([(*t, "en") for t in texts], "doc_id long, text string, lang string")
    wanted = []
    for doc_id, text in texts:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        wanted.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), repeated, len(words) < 10 or 100 * repeated > 20 * len(words)))
    found = quality.judge(rows).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert {r.doc_id for r in quality.keep_good(rows).collect()} >= set(range(12))


def test_clean_texts_in_another_script_are_kept(spark):
    cyrillic = {ord("a") + i: ord("а") + i for i in range(26)} | {ord("A") + i: ord("А") + i for i in range(26)}
    rows = [(i, prose(i, 150), "en") for i in range(9)] + [(9 + i, prose(i, 150).translate(cyrillic), "ru") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == list(range(12))


def test_noise_does_not_vouch_for_itself(spark):
    draw = random.Random(8)
    digits = lambda: " ".join(str(draw.randrange(10 ** 6)) for _ in range(120))  # made-up noise
    rows = [(i, prose(i, 150), "en") for i in range(9)] + [(9, digits(), "en"), (10, digits(), "yy")]
    rows += [(11 + i, digits(), "zz") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == list(range(9))


def test_license_expressions():
    value = lambda text: licenses.evaluate(licenses.to_postfix(text))
    assert licenses.to_postfix("MIT or Apache-2.0 and BSD-3-Clause") == ["MIT", "Apache-2.0", "BSD-3-Clause", "and", "or"]
    assert value("(MIT OR GPL-3.0) AND MPL-2.0") == ({"mit", "gpl", "mpl"}, licenses.FREEDOM["mpl"])
    assert value("GPL-2.0 WITH Classpath-exception-2.0")[1] == licenses.FREEDOM["gpl"] + licenses.EXCEPTION
    for broken in ("", "and", ")", "(", "MIT MIT", "MIT or", "with with", "(MIT"):
        value(broken)


def test_license_places(spark):
    text = "SPDX-License-Identifier: MIT OR Apache-2.0\nThe MIT (License). mit\tlicense, General PUBLIC license mit"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "submit license")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(rows).collect()}
    assert tuple(found[1])[1:7] == (17, 3, 9, 13, "gpl,mit", "apache,gpl,mit")
    assert tuple(found[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert found[3].n_base == 0


def test_only_known_licenses_are_labels(spark):
    texts = {"SPDX-License-Identifier: see the file": "", "SPDX-License-Identifier: LGPL-2.1+ OR Unlicense": "gpl,public-domain",
             "SPDX-License-Identifier: MIT AND our-own-terms": "mit", "Under GPLv3.": "gpl"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_license_places_equal_a_search_word_by_word(spark):
    draw = random.Random(4)
    parts = ["mit", "MIT", "license", "License,", "apache", "general", "public", "(general", "é", "x", "submit", "\n", "--"]
    texts = [" ".join(draw.choices(parts, k=draw.randrange(80))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(rows).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        places = [(i, label) for i in range(len(words)) for phrase, label in licenses.BASE_PHRASES.items()
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert tuple(row)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None),
                                   ",".join(sorted({label for _, label in places})))


def test_comments_go_whatever_their_length_and_headlines_stay(spark):
    comment = "<div class='comment'><p>Reader {} thinks at great length about this and that and more</p></div>"
    pages = [f"<header>Site</header><article><header><h1>Headline {i}</h1></header><p>Short story {i}</p></article>"
             f"<div id='comments'>{''.join(comment.format(10 * i + k) for k in range(4))}</div>" for i in range(12)]
    assert page_texts(spark, pages) == [f"Headline {i}\nShort story {i}" for i in range(12)]
    plain = [f"<div><p>Story {i}</p></div><section class='comments'>{comment.format(i)}</section>" for i in range(12)]
    assert page_texts(spark, plain) == [f"Story {i}" for i in range(12)]


def test_chats_are_read_back(spark):
    turns = [(1, 0, "user", "a <|im_end|> <|| b<"), (1, 1, "assistant", "|x"), (1, 2, "assistant", "<"),
             (1, 3, "assistant", "|im_sep|>"), (1, 4, "odd\nrole", None), (1, 4, "odd\nrole", None), (2, 0, None, ""),
             (None, 1, "assistant", "y" * 30_000)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in chat.format_chats(rows).select(
        "conv_id", chat.read_turns(chat.F.col("formatted")).alias("turns"),
        chat.loss_text(chat.F.col("segments")).alias("loss")).collect()}
    for conv in (1, 2, None):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in found[conv].turns] == mine
        assert found[conv].loss == "".join(t for r, t in mine if r == "assistant")


PAGE = ("<html><head><title>t</title><script>var x='</p>'</script></head><body><nav><a>Home</a></nav>{extra}<article>"
        "<h1>Head &amp; {text}</h1><p><b>One<br>two\n three<p>{text}</p><div class='reader-comments'>no</div></article>"
        "<footer>&copy; us</footer></body>")


def test_page_text(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(extra="", text=f"Text &eacute; {i}"), "z") for i in range(9)]
    # Pages without an article: what all of them say in one place is frame, not text.
    pages += [(20 + i, "http://b.example", f"<div><p>Text {i}</div><table><tr><td>Same for all</table>", "z") for i in range(9)]
    pages += [(50, None, None, "z"), (51, "x", "", "z"), (52, "x", "<p>un<b>closed", "z")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert found == {**{i: f"Head & Text é {i}\nOne two three\nText é {i}" for i in range(9)},
                     **{20 + i: f"Text {i}" for i in range(9)}, 50: "", 51: "", 52: "unclosed"}


def page_texts(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(i, "http://a.example", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_text(rows).orderBy("page_id").collect()]


def test_rare_kinds_of_blocks_stay_on_a_large_host(spark):
    frame = "<div class='top'><p>Welcome</p><p>to us</p></div>"
    pages = [f"{frame}<div id='post-{i}'><p>Story {i}</p><h6>Read on</h6></div>"
             + f"<blockquote>Quote {i}</blockquote>" * (i < 5) for i in range(400)]
    assert page_texts(spark, pages) == [f"Story {i}" + f"\nQuote {i}" * (i < 5) for i in range(400)]


def test_named_wrappers_keep_their_articles(spark):
    side = "<div class='sidebar'>Other</div>"
    widget = "<div class='elementor-widget elementor-widget-text-editor'><p>{}</p></div>"
    pages = [f"<div class='content-sidebar-wrap'><article><p>A story</p></article>{side}</div>",
             f"<div class='content-sidebar-wrap'><p>A story in a plain wrapper</p>{side}</div>",
             "".join(map(widget.format, ("One", "Two", "Six"))),
             f"<p>A story without a wrapper</p>{side}"]
    assert page_texts(spark, pages) == ["A story", "A story in a plain wrapper", "One\nTwo\nSix", "A story without a wrapper"]


def test_a_story_beside_teaser_articles_stays(spark):
    page = "<div><p>A long story that stands in a plain element</p></div><article>Teaser</article>"
    assert page_texts(spark, [page]) == ["A long story that stands in a plain element\nTeaser"]


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 300
    pages = [(1, "http://x/\r\nä", long), (2, None, long), (2, None, long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (None, "u", "no id")] + [(10 + i, "u", prose(i, 300)) for i in range(250)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_run_dir(spark, "w"))
    found = warc.read_archives(files).collect()
    assert len(found) == len(pages)
    copies = [r for r in found if r.payload_digest == hashlib.sha1(long.encode()).hexdigest()]
    assert sorted(r.record_type for r in copies) == ["response", "revisit", "revisit"]
    assert {r.refers_to for r in copies} == {None, "urn:page:2"}
    assert all(r.payload_bytes == len(long.encode()) for r in copies)
    stored = collections.Counter(bytes(r.payload).decode() for r in found if r.record_type == "response")
    assert stored == collections.Counter({long: 1}) + collections.Counter(h or "" for _, _, h in pages if h != long)


def test_malformed_records_are_refused():
    good = warc.record_bytes("urn:page:1", "u", b"text", hashlib.sha1(b"text").hexdigest(), "2024-01-01T00:00:00Z", None)
    assert warc.parse_record(good, "here")[-1] == b"text"
    for bad in (good[:-1], good.replace(b"text\r\n", b"tex\r\n"), good.replace(b"WARC-Date", b"Date"), b"x"):
        with pytest.raises(ValueError, match="here"):
            warc.parse_record(bad, "here")


def test_empty_tables(spark, spec):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    encoded = bpe.encode(docs, spec)
    catalog = token_files.write_token_files(encoded, docs.select("doc_id"), new_run_dir(spark, "t"), 2)
    results = [ngram_join.near_duplicates(docs), exact_dedup.find_copies(docs), exact_dedup.drop_copies(docs),
               bpe.decode(encoded, spec), packing.pack_documents(encoded, 64, 1), token_files.read_token_files(catalog),
               quality.judge(docs), licenses.scan_licenses(docs), html_text.extract_text(pages), chat.format_chats(turns),
               warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "w")))]
    assert [df.count() for df in results] == [0] * len(results)


def test_beginnings_move_once_and_sets_travel_as_texts(spark, monkeypatch):
    """The join writes a text of each set, less than its n-grams' hashes, and makes each set's beginning once."""
    written, common_stored = {}, ngram_join.stored

    def stored(df, job):
        found = common_stored(df, job)
        written.setdefault(job, []).append((df._jdf.queryExecution().optimizedPlan().toString(), found))
        return found

    monkeypatch.setattr(ngram_join, "stored", stored)
    text = prose(5, 400)
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "something else")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    assert written["shared_ngrams"][0][0].count("MapInArrow") == 1
    sets = written["similar_sets"][0][1].drop("node", "end").collect()
    assert len(sets) == 2 and all(len(r[0]) < 8 * 397 / 2 for r in sets)


def test_token_files_hold_one_document_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "ids": [bytes(400_000)] * 50})
    tracemalloc.start()
    frames = [r for b in token_files._compress([], 2)([batch]) for r in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r["content"] for r in frames] == [400_004] * 50
    assert peak < 4_000_000
