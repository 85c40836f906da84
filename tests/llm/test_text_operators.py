"""Training-text operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import archives, components, language, licences, main_text, near_copies, nearest, packing, personal_data, toxicity
from logsift.llm.benchmark_leaks import find_leaks
from logsift.llm.work import settle

DOCS = "doc_id bigint, text string, lang string"


def docs_of(spark, texts, extra=True):
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    return df.withColumns({"score": F.lit(1), "signature": F.lit("x"), "list_id": F.lit(0)}) if extra else df


def test_personal_data_spans_and_redaction(spark):
    # invented addresses and numbers
    texts = [
        "write to a.b@c-d.example.org_x@y.zz or +1 (202) 555-0100, host 10.0.0.255 not 10.0.0.256",
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112; iban DE89 3704 0044 0532 0130 00",
        "é" * 3 + " me@mail.example " + "7" * 5000 + "." * 300,
        "a@b.cc " * 700,
        "",
        None,
    ]
    found = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert all((text or "")[s["start"] : s["end"]] == s["value"] for s in row["spans"])
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text or "")]
        assert [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == "email"] == mails
    assert [s["kind"] for s in found[0]["spans"]] == ["email", "email", "ip", "phone"]
    assert [s["kind"] for s in found[1]["spans"]] == ["card", "iban"]
    clean = personal_data.redact(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert "[CARD] and 4111 1111 1111 1112; iban [IBAN]" in clean[1]["text"]
    assert clean[3]["text"] == "[EMAIL] " * 700
    assert clean[4]["text"] == "" and clean[5]["text"] is None


def test_secrets_need_a_word_that_says_so(spark):
    # made-up credentials
    key = "0123456789abcdef" * 2
    texts = [f'token = "{key}" and api_key={key}', f"commit {key}", f"token digest {key}", "token " + "a" * 10**6, f"TOKEN: {key.upper()}!"]
    found = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["spans"]] for r in found] == [["secret", "secret"], [], [], [], ["secret"]]
    clean = personal_data.redact(docs_of(spark, texts[:2])).orderBy("doc_id").collect()
    assert [r["text"] for r in clean] == ['token = "[SECRET]" and api_key=[SECRET]', texts[1]]


def test_licence_expressions_and_notices(spark):
    assert licences.parse_expression("(MIT OR GPL-3.0-only) AND Apache-2.0 */") == ({"mit", "gpl-3", "apache-2"}, True)
    assert licences.parse_expression("MIT AND GPL-2.0+") == ({"mit", "gpl-2"}, False)
    assert licences.parse_expression(") AND") is None
    texts = ["Used under the MIT-License; UNDER THE mit license!", "", None, "under the mit licenses", "(" * 9000]
    rows = licences.scan_licences(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_base"] for r in rows] == [2, 0, 0, 0, 0]
    assert (rows[0]["first_word"], rows[0]["last_word"], rows[0]["n_words"]) == (1, 5, 9)


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://x.example/a\r\nb", "é\r\n\r\nWARC/1.1"), (1, None, "é\r\n\r\nWARC/1.1"), (2, "u", None), (5, "u", ""), (9, "u", "x" * 99999)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives.write_archives(df, str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert {p: (r["record_type"], r["refers_to"]) for p, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 9: ("response", None)
    }
    for page, _, html in pages:
        raw = (html or "").encode()
        assert rows[page]["payload_bytes"] == len(raw)
        assert rows[page]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert rows[page]["record_type"] == "revisit" or bytes(rows[page]["payload"]) == raw


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "Élan,", "x9", "don't", "İ", "***"]) for _ in range(rng.randint(0, 900))) for _ in range(60)]
    texts += ["", None, "word " * 9000, "a\tb\n\nc  d"]
    pieces = packing.pack_documents(docs_of(spark, texts), path).collect()
    direct = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(bytes(p["ids"]) for p in own) == ids
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 4096 or n & (n - 1) == 0 for n in sequences.values())


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(2)
    item = [f"word{rng.randrange(10**6)}" for _ in range(30)]
    edited = [w for i, w in enumerate(item) if i not in (4, 17)]
    edited[10] = "other"
    noise = [f"noise{rng.randrange(10**6)}" for _ in range(40)]
    texts = [" ".join(noise + item).upper(), ", ".join(noise[:9] + edited + noise), " ".join(noise), " ".join(item[:15]), None, ""]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "the of"), (9, None)], "item_id bigint, text string")
    rows = find_leaks(docs_of(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in rows} == {(0, 7, 0), (1, 7, 3)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copy_groups_match_all_pairs(spark, words, percent):
    rng = random.Random(words)
    base = [[rng.choice("abcdefghijklmnop") + str(rng.randrange(40)) for _ in range(n)] for n in (12, 40, 90, 200)]
    texts = ["", None, "one", "One", "two words", "a b c"]
    for text in base:
        for _ in range(25):
            copy = list(text)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_copies.near_copy_groups(docs_of(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == group
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]


def test_long_chains_of_links_need_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(components, "settle", lambda df, name: passes.append(name) or settle(df, name))
    links = spark.range(300).select((F.col("id") * 8 % 301).alias("u"), ((F.col("id") + 1) * 8 % 301).alias("v"))
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == dict.fromkeys(range(1, 301), 0)
    assert len(passes) <= 3


def test_near_copies_under_repeated_or_missing_ids(spark):
    first, second, third = ([f"{name}{i}" for i in range(80)] for name in "abc")
    texts = [(7, first), (7, second), (8, [*first, "end"]), (9, [*second, "end"]), (None, third), (None, [*third, "end"])]
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in texts], "doc_id bigint, text string")
    groups = near_copies.near_copy_groups(df).where("doc_id > 7").collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {8: 7, 9: 7}
    sets = near_copies.measure_sets(df, 3).where("part = -1 and doc_id is null")
    pair = sets.agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    assert near_copies.confirmed(pair, df, sets, 3, 90).count() == 1


def test_near_copies_in_long_lists_are_dealt_into_blocks(spark, monkeypatch):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(60, 120)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    docs = docs_of(spark, texts)
    whole = near_copies.near_copy_groups(docs).orderBy("doc_id").collect()
    propose, longest = near_copies.propose_pairs, []

    def watched(lists, *how, **more):
        longest.append(lists.groupBy("list_id").count().agg(F.max("count")).first()[0] or 0)
        return propose(lists, *how, **more)

    monkeypatch.setattr(near_copies, "propose_pairs", watched)
    monkeypatch.setattr(near_copies, "LIST_SETS", 20, raising=False)
    monkeypatch.setattr(near_copies, "PARTNER_TEXTS", 2, raising=False)
    assert near_copies.near_copy_groups(docs).orderBy("doc_id").collect() == whole
    assert max(longest) < 80


def test_main_text_drops_templates_and_noise(spark):
    page = "<body class='has-sidebar'><div id=top>Shared links here</div><div><p>Own {0}<b>b</b>old &amp; x<br>end</div><form>f</form></body>"
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)]
    article = "<main><nav>n</nav><p>A<p>B<div class='ad box'>ad</div></main><div class=comments><article>c</article></div>"
    pages += [(20, "http://o.example/", article), (21, None, None), (22, "bad", "a < b <"), (23, "http://o.example/", "")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("template", F.lit(1))
    rows = {r["page_id"]: r["text"] for r in main_text.extract_main_text(df).collect()}
    assert rows[3] == "Own 3bold & x end"
    assert (rows[20], rows[21], rows[22], rows[23]) == ("A B", "", "a < b <", "")


def texts_of(spark, pages):
    df = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id bigint, url string, html string")
    return [r["text"] for r in main_text.extract_main_text(df).orderBy("page_id").collect()]


def test_repeated_articles_are_no_template(spark):
    copy = "<body><div><p>A story</p></div><section>told twice</section></body>"
    marked = "<body><article><div>Shared verse</div><ul><li>point</ul><p>Own {}</p></article></body>"
    pages = [("http://h.example/a", copy)] * 9 + [("http://h.example/b", marked.format(i)) for i in range(9)]
    assert texts_of(spark, pages) == ["A story told twice"] * 9 + [f"Shared verse point Own {i}" for i in range(9)]


def test_class_names_are_read_whole(spark):
    kept = [
        "<article class='post category-social'>Text</article>",
        "<main class='no-sidebar'>Text</main>",
        "<article class='has-banner'>Text</article>",
        "<article class='post comment'>Text</article>",
        "<div class='content-sidebar'>Text</div>",
        "<div class='main-nav'>n</div><div id='main-content'>Text</div><article class='comment'>c</article>",
        "<p>Text</p><div class='cookie-banner'>c</div><div class='site-footer'>f</div>",
        "<article>Text</article><div class='comments-area'><article class='social'>c</article></div>",
    ]
    assert texts_of(spark, [(None, page) for page in kept]) == ["Text"] * len(kept)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p>A<div class='user-comments'>c<article>d</article></div><p>B</article>", "A B"),
        ("<article><p>A<div class='ad-slot-1'>ad</div><div id=sponsored-2>ad</div><p>B</article>", "A B"),
        ("<article><header><h1>Title</h1><div class=ads>ad</div></header><p>A</article>", "Title A"),
        ("<header><h1>Site</h1></header><article><p>A</article><header>x</header>", "A"),
        ("<div class='user-comments'><article><header>h</header>c</article></div><main>A</main>", "A"),
        ("<article><div class='no-ads'>A</div><div class='has-comments'>B</div><div class=roads>C</div></article>", "A B C"),
        ("<article class='comments-open'>A</article>", "A"),
    ],
)
def test_adverts_and_comments_go_and_titles_stay(page, text):
    assert " ".join(main_text.PageReader().read(page).result()[0].split()) == text


def test_licence_tags_name_known_licences_in_linear_time():
    assert licences.parse_expression("see the LICENSE file") is None
    assert licences.parse_expression("MIT OR whatever you like") == ({"mit"}, True)
    assert licences.parse_expression("GPL-2.0-or-later WITH Classpath-exception-2.0") == ({"gpl-2"}, False)
    assert licences.parse_expression("LicenseRef-Own AND BSD-3-Clause") == ({"licenseref-own", "bsd-3-clause"}, False)
    finder = licences._automaton()
    began = time.process_time()
    row = licences.scan_text("SPDX-License-Identifier: MIT\n" * 100_000, finder)
    assert row[5] == ["mit"] and time.process_time() - began < 20


def test_only_letters_count_as_letters():
    model = language.LanguageModel.from_profiles(["a", "b"], np.random.default_rng(1).random((2, language.BUCKETS)))
    for text in ("½ ² ① Ⅷ", "12 _ -", "", None):
        assert model.predict(text)[:2] == ("und", 0.0)
    assert model.predict("² é")[0] in ("a", "b")


def test_templates_of_a_section(spark):
    page = "<body><div>Links of part {0}</div><div>Imprint</div><p>Own {0} {1}</p></body>"
    places = [(part, i) for part in range(5) for i in range(6)]
    pages = [(f"http://h.example/{part}/{i}", page.format(part, i)) for part, i in places]
    assert texts_of(spark, pages) == [f"Own {part} {i}" for part, i in places]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": "the of and ing tion", "bb": "der und sch keit ung", "cc": "que les eau oir ment"}
    rows = [(i, " ".join(rng.choices(s.split(), k=30)), lang) for i, (lang, s) in enumerate(list(sounds.items()) * 20)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "bb"), (902, "", None)], DOCS)
    model = language.learn_languages(df.where("doc_id % 4 <> 2"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(df, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    assert got[900] == got[901] == got[902] == "und"
    nothing = language.predict_languages(df, language.learn_languages(df.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    # invented insults
    texts = [" ".join(rng.choices("red blue green house tree walk".split(), k=40) + ["you grobblefink"] * (i % 3 == 0)) for i in range(150)]
    df = docs_of(spark, [*texts, "", None])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)] + [(150, None)], "doc_id bigint, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.ToxicityModel.fit(df, labels).score(df).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(100, 150))
    assert scores[150] == scores[151] < 0.3
    none = toxicity.ToxicityModel.fit(df, labels.where("toxic = 0")).score(df)
    assert {r["score"] for r in none.collect()} == {0.0}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype("float32")
    vectors[40:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 50 == 0, 5).collect()
    exact = vectors.astype(float)
    for query in range(0, 300, 50):
        scores = exact @ exact[query] / np.linalg.norm(exact, axis=1) / np.linalg.norm(exact[query])
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])] == best


def test_nearest_vectors_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 10)
    vectors = np.random.default_rng(6).normal(size=(6000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 5).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argsort(-(unit[::20] @ unit.T), axis=1)[:, 1:6]
    true = {(20 * row, int(i)) for row, ids in enumerate(near) for i in ids}
    assert len(got & true) >= 0.9 * len(true)


def test_empty_tables(spark):
    docs = docs_of(spark, ["x"]).limit(0)
    assert near_copies.near_copy_groups(docs).count() == 0
    assert nearest.nearest_neighbours(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
    assert licences.scan_licences(docs).count() == 0
