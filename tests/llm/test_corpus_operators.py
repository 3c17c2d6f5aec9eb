"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiez.llm import bpe, curves, imatch, language, licenses, line_runs, packing, page_templates, repeats, simhash

SCHEMA = "doc_id long, text string, lang string, line long, score string, removed string"
# Invented words; odd rows: null, empty, blank, repeated and very long texts, and clashing column names.
WORDS = "ola brim tesk vonda kirr eplu sont mave rilk dozen fusta jeb".split()


def sentence(rng, n=8):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    out = [(i, "\n".join(sentence(rng) for _ in range(4)) + ("\n  Shared LINE " if i % 2 else ""), "aa", 1, "s", "r") for i in range(30)]
    out += [(30, None, None, 1, None, None), (31, "", "aa", 1, "s", "r"), (32, " \n\t", "aa", 1, "s", "r"), out[3], out[3],
            (33, out[4][1], "aa", 1, "s", "r"), (34, sentence(rng, 9000), "aa", 1, "s", "r"), (None, "lonely é words", "aa", 1, "s", "r")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer(spark, docs, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_vocabulary())
    rng = random.Random(2)
    texts = ["".join(rng.choice(" \n\tab'sÀé12½.,　日😀\x1c\x85") for _ in range(rng.randint(0, 30))) for _ in range(800)]
    texts += ["a <|endoftext|>  b<|endoftext|>", "ab" * 3000, "\xa0 x \xa0 ", "it's  we'll '  's", ""]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    encoder = bpe.Encoder(bpe.MergeTable(bpe.default_vocabulary()))
    assert [np.frombuffer(b"".join(x), "<u4").tolist() for x in encoder.encode(texts)] == want
    back = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in back) and len(back) == docs.count()
    assert bpe.round_trip_digests(none).count() == 0


def test_transducer_holds_exactly_its_words():
    rng = random.Random(3)
    words = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 7))): bytes(4 * rng.randint(1, 3)) for _ in range(300)}
    words = {w: bytes([i % 251]) + v[1:] for i, (w, v) in enumerate(words.items())}
    mapped = bpe.WordTransducer.mapped(bpe.WordTransducer.compile(words).store.tobytes())
    asked = [*words, b"", b"d", *(w + b"a" for w in words)]
    assert mapped.find(asked) == [words.get(w) for w in asked]


@pytest.mark.parametrize("capacity", [5, 12, 100, 2048])
def test_bins_are_full_from_the_start_and_hold_every_piece_once(capacity):
    rng = random.Random(capacity)
    counts = Counter(min(capacity, int(rng.expovariate(4 / capacity)) + 1) for _ in range(2000))
    bins, ranks = defaultdict(list), defaultdict(list)
    for size, rank, n, first, each, offset in packing.plan_bins(dict(counts), capacity):
        for i in range(n):
            bins[first + i // each].append((offset + i % each * size, size))
            ranks[size].append(rank + i)
    assert all(sorted(ranks[s]) == list(range(n)) for s, n in counts.items())
    for held in bins.values():
        ends = [0]
        for offset, size in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= capacity
    assert len(bins) <= 1.02 * sum(s * n for s, n in counts.items()) / capacity + 1


def test_packed_documents(docs, none):
    found = packing.pack_documents(docs, capacity=64, keep_ids=True).collect()
    assert Counter(r["doc_id"] for r in found if r["piece"] == 0) == Counter(r["doc_id"] for r in docs.collect())
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["token_ids"]) == r["length"] and (r["piece"] == 0 or r["length"] == 64)
    assert all(sum(n for _, n in p) <= 64 and min(p)[0] == 0 for p in places.values())
    assert packing.pack_documents(none).count() == 0


def test_fingerprint_copies_are_not_sent_to_the_driver(spark, capsys):
    links = simhash.linked_fingerprints(spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"))
    links.collect()
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan.split("Initial Plan")[0]


def test_near_duplicate_groups_are_not_sent_to_the_driver(spark, capsys):
    classes = simhash.near_duplicate_classes(spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', id, id % 7, id % 3, id + 1) AS text"))
    assert len(classes.collect()) == 200
    classes.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_linked_fingerprints_equal_brute_force(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    marks = {s ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for s in seeds for _ in range(8)}
    marks = sorted(m - (m >> 63 << 64) for m in marks)
    for bits in (0, 2, 3, 5):
        got = simhash.linked_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), bits).collect()
        want = {(a, b) for i, a in enumerate(marks) for b in marks[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        assert {tuple(r) for r in got} == want


def test_near_duplicates(docs, none):
    classes = {r["doc_id"]: r for r in simhash.near_duplicate_classes(docs).collect()}
    assert classes[33]["component_id"] == 4 and classes[31]["component_id"] == 30 and classes[32]["fingerprint"] == 0
    kept = [r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()]
    assert 33 not in kept and kept.count(3) == 1 and None in kept
    assert simhash.drop_near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (sentence(random.Random(i), 60) for i in range(3))
    made = [(1, a), (1, b), (1, b), (2, a), (None, b), (None, c), (None, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c)])


def test_shared_lines(docs, rows, none):
    keys = [[x.strip(line_runs.STRIPPED).lower() for x in (r[1] or "").split("\n")] for r in rows]
    held = Counter(k for ks in keys for k in set(ks))
    want = Counter((r[0], "\n".join(x for x, k in zip((r[1] or "").split("\n"), ks, strict=True) if not k or held[k] < 10))
                   for r, ks in zip(rows, keys, strict=True))
    assert held["shared line"] >= 10
    assert Counter((r["doc_id"], r["text"]) for r in line_runs.drop_frequent_lines(docs).collect()) == want
    assert line_runs.drop_frequent_lines(none).count() == 0


def test_repeated_passages(spark, docs, none):
    rng = random.Random(5)
    passage = " ".join(sentence(rng) for _ in range(8))
    made = [(1, f"{sentence(rng)} {passage} {sentence(rng)}"), (2, f"start here {passage} {sentence(rng)}"), (3, sentence(rng, 60)), (4, None)]
    found = {r["doc_id"]: r for r in repeats.drop_repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert [found[i]["text"] for i in (1, 3, 4)] == [made[0][1], made[2][1], None]
    (span,) = found[2]["removed"]
    assert found[2]["text"] == made[1][1][:span["start"]] + made[1][1][span["end"]:] and span["end"] - span["start"] > 0.8 * len(passage)
    assert repeats.drop_repeated_passages(docs).count() == docs.count() and repeats.drop_repeated_passages(none).count() == 0


def test_copies_inside_other_text_are_found(spark):
    rng = random.Random(8)
    words = [rng.choice(WORDS) + str(rng.randrange(500)) for _ in range(3000)]
    signs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    made = [(0, " ".join(words)), (1, signs)]
    made += [(i, f"x{i} y{i} " + " ".join(words[50 * i:50 * i + 51]) + f" z{i}") for i in range(2, 50)]
    made += [(50, f"\u3042{signs[100:200]}\u3044")]
    found = {r["doc_id"]: r for r in repeats.drop_repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert all(len(found[i]["removed"]) == 1 and len(found[i]["text"]) < len(text) for i, text in made[2:])
    assert all(found[i]["text"] == text for i, text in made[:2])


def test_known_lines_stay_if_they_never_stood_together(spark):
    rng = random.Random(9)
    lines = [sentence(rng, 6) for _ in range(40)]
    made = [(i, f"{sentence(rng, 20)}\n{line}\n{sentence(rng, 20)}") for i, line in enumerate(lines)] + [(200, "\n".join(lines))]
    found = repeats.drop_repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(made)


def test_language_of_held_out_documents(spark, data_dir, none):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = language.is_held_out(F.col("doc_id"))
    model = language.fit_model(table.where(~held))
    right = language.with_language(table.where(held), model).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 ! ½ ² ³",), ("³",)], "text string")
    assert {tuple(r)[1:] for r in language.with_language(odd, model).collect()} == {("und", 0.0)}
    assert language.with_language(odd, language.fit_model(none)).count() == 4


def test_forward_scores_sum_over_all_segmentations():
    model = language.PieceModel(["▁", "▁a", "a", "b", "ab", "▁ab"], ["x"])
    model.share[:, 0] = np.arange(1, 8) / 28

    def total(word):
        parts = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                h = language._piece_hashes(np.array([[*map(ord, word[start:end])]], np.uint64), end - start)[0, 0]
                k = np.flatnonzero(model.hashes == h)
                parts[end] += parts[start] * (model.share[k[0], 0] if len(k) else model.share[-1, 0] * (end - start == 1))
        return np.log(parts[-1])

    assert np.allclose(model.score(["ab", "abab", "cab"])[:, 0], [total("▁ab"), total("▁abab"), total("▁cab")])


def test_fingerprints_of_equal_and_edited_texts(docs, none):
    found = imatch.compare_with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), imatch.fit_lexicon(docs)).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in docs.collect())
    marks = defaultdict(set)
    for r in found:
        assert 0 <= r["near_edited"] <= 1 and r["n_chars"] == len(texts[r["doc_id"]])
        marks[texts[r["doc_id"]]].add(r["fingerprint"])
    assert all(len(m) == 1 for m in marks.values())
    assert len(imatch.fit_lexicon(none)) == 0


def test_texts_without_lexicon_terms_are_told_apart():
    mark = imatch.Fingerprinter(np.empty(0, np.uint64))
    assert mark("ola brim") == mark("Brim, ola!") != mark("tesk vonda") and mark("") == "0000" * 64
    assert imatch.likeness(mark("ola brim"), mark("tesk vonda")) < 0.2


def test_licence_matches_equal_brute_force():
    scan = licenses.LicenseAutomaton()
    runs = {tuple(w[i:j]) for _, w, _ in scan.templates for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    phrases = [(k, tuple(w)) for k, (_, w, notice) in enumerate(scan.templates) if not notice]
    rng = random.Random(6)
    for _ in range(300):
        words = [rng.choice([b"gnu", b"general", b"public", b"license", b"apache", b"mit", b"cc", b"by", b"the", b"x"]) for _ in range(20)]
        found, matches = scan.scan(words)
        assert sorted(found) == sorted((i, k) for k, p in phrases for i in range(20) if tuple(words[i:i + len(p)]) == p)
        longest = [max((n for n in range(1, i + 2) if tuple(words[i + 1 - n:i + 1]) in runs), default=0) for i in range(20)]
        assert [m[:2] for m in matches] == [(i + 1, n) for i, n in enumerate(longest) if n >= 3 and (i == 19 or longest[i + 1] != n + 1)]


def test_licence_columns(spark, docs):
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    r = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (12, 2, 3, 7, "cc-by,mit")
    assert r["labels"] == "cc-by,cc-by-nc,mit" and r["score"] == 1
    assert [(x.label, x.first_word, x.last_word) for x in r["spans"]] == [("mit", 0, 4), ("cc-by-nc", 5, 11)]
    assert licenses.scan_licenses(docs).where("text IS NULL").first()["n_words"] == 0
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "label"), [
    ("Licensed under the Mozilla Public License, Version 2.0.", "mpl"),
    ("Licensed under the Quux License, Version 2.0.", None),  # a made-up licence
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "lgpl"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "cc-by-nd"),
    (licenses.NOTICES["agpl"][2], "agpl"), (licenses.NOTICES["mit"][2], "mit"), ("licensed under the", None),
])
def test_licences_with_shared_wording(text, label):
    scan = licenses.LicenseAutomaton()
    n = len(licenses.text_words(text))
    for before in (0, 5000):
        spans = licenses.scan_text(scan, "word " * before + text + " end")[-1]
        assert [(s["label"], s["first_word"], s["last_word"]) for s in spans] == ([(label, before, before + n - 1)] if label else [])


def test_articles_of_pages(spark):
    # Made-up pages with a notice that all share, broken markup and no semantic elements.
    page = ('<html><head><title>t</title></head><body><div class="menu"><a href="/">Home</a></div><div class="main">'
            "<h1>Title {0}</h1><p>One &amp; <b>t</b>wo {0}<br>three<p>Sign up today!</p></div>"
            '<div class="comments"><p>Nice {0}</p></div><script>"</p>"</script></body>')
    made = [(i, f"http://a.example/{i}", page.format(i)) for i in range(25)]
    made += [(90, None, None), (91, "x", ""), (92, "http://b.example/", "<p>Only  this")]
    found = {r["page_id"]: r["text"] for r in page_templates.extract_articles(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} One & two {i} three" for i in range(25))
    assert (found[90], found[91], found[92]) == ("", "", "Only this")


def article(page):
    return page_templates.article_text(page, None, set())


def test_articles_inside_forms_and_widgets_stay():
    # Made-up pages.
    body = "<article><h1>Head</h1><p>Long text of the article.</p>{}</article>"
    for around in ("<form>{}</form>", "<div class='elementor-widget-container'>{}</div>", "<div id='search-page'>{}</div>"):
        page = "<nav><p>Home</p></nav>" + around.format(body.format("")) + "<div class='widget'><p>Weather</p></div><form><p>Mail</p></form>"
        assert article(page) == "Head Long text of the article."
    assert article("<form><div><p>Only prose, and much of it.</p></div></form><div class='ad'><p>Buy</p></div>") == "Only prose, and much of it."
    kept = "<section class='related-work'><p>Before us.</p></section><div class='market-share'><p>Half.</p></div>"
    gone = "<div class='related-posts'><p>More</p></div><div class='share'><p>Tell</p></div><div class='comments'><p>No!</p></div>"
    assert article(body.format(kept + gone)) == "Head Long text of the article. Before us. Half."


def test_inline_adverts_go():
    assert article("<p>One <span class='ad'>buy <span>now</span></span>two</p><p><b class='ad'>open<p>three</p>") == "One two three"


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for part in ("<a ", "<div ", "<!", "<a '", '<a "', "<script></script ", "<div>"):
        article("<p>x</p>" + part * 100_000)
    assert time.process_time() - start < 60


def test_notices_that_only_the_template_reveals(spark):
    # Made-up pages: one page of the large host lacks the notice and one has it twice; the small host has four pages.
    large = [(i, f"http://a.example/{i}", f"<article><h1>T{i}</h1><p>Story {i}</p>" + "<p>We moved.</p>" * (1 + (i == 3) - (i == 4)) + "</article>")
             for i in range(40)]
    small = [(100 + i, f"http://b.example/{i}", f"<article><h1>T{i}</h1><p>Story {i}</p><p>Quoted.</p><div class='x'>We moved.</div></article>")
             for i in range(4)]
    pages = spark.createDataFrame(large + small, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_templates.extract_articles(pages).collect()}
    assert all(found[i] == f"T{i} Story {i}" for i in range(40))
    assert all(found[100 + i] == f"T{i} Story {i} Quoted." for i in range(4))
    assert page_templates.extract_articles(pages.limit(0)).count() == 0


def test_recall_of_nearest_vectors(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((3000, 24)).astype("float32")
    x[5:40] = x[4]
    made = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [1.0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    found = curves.nearest_neighbours(table, table.where("vec_id % 50 = 0"), count=10, block_rows=200).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r["query_id"]].append(r["vec_id"])
        assert np.isclose(r["score"], x[r["query_id"]].astype(float) @ x[r["vec_id"]].astype(float))
    scores = x.astype(float) @ x.astype(float).T
    hits = [len(set(got[q]) & {i for i in np.argsort(-scores[q], kind="stable") if i != q and i in set(np.argsort(-scores[q], kind="stable")[:11])})
            for q in range(0, 3000, 50)]
    assert sum(hits) / (10 * len(hits)) >= 0.9 and all(len(v) == 10 for v in got.values())
    assert curves.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
