"""Licence notices, languages, vector search and main texts."""

from __future__ import annotations

import random

import numpy as np

from claimwise.llm import language, licenses, main_text, top_products


def test_licence_places(spark, empty):
    texts = {
        1: "Licensed under CC-BY, or cc by cc by. All rights reserved", 2: "general public, license", 3: None,
        4: "the GNU General Public\nLicense version 3", 5: "all rights are reserved", 6: "cc",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {x.doc_id: x for x in licenses.scan_licenses(docs).collect()}
    assert [(got[k].n_base, got[k].first_word, got[k].last_word, got[k].base_labels) for k in sorted(texts)] == [
        (4, 2, 9, "cc-by,reserved"), (1, 0, 0, "gpl"), (0, None, None, ""), (1, 2, 2, "gpl"), (0, None, None, ""), (0, None, None, ""),
    ]
    assert got[3].n_words == 0 and got[3].score == 0 and 0 < got[4].score <= 1
    assert licenses.scan_licenses(empty).count() == 0


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    letters = {"aa": "aeiouklmn", "bb": "rstzxäöü", "cc": "bcdfgéèà"}  # made-up languages
    rows = [
        (k, " ".join("".join(rng.choices(letters[x], k=5)) for _ in range(30)), x)
        for k, x in enumerate(list(letters) * 120)
    ]
    docs = spark.createDataFrame([*rows, (-1, None, "aa"), (-2, "12 34 !", "aa"), (-3, "", None), (-4, "½ ² ٣", "bb")], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 5 != 0"))
    got = {x.doc_id: x for x in language.identify_language(docs, model).collect()}
    held = [x for x in rows if x[0] % 5 == 0]
    assert sum(got[k].lang_pred == x for k, _, x in held) >= 0.98 * len(held)
    assert {got[k].lang_pred for k in (-1, -2, -3, -4)} == {"und"} and all(0 <= x.score <= 1 for x in got.values())
    assert language.identify_language(empty, language.train_language_model(empty)).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (300, 12))
    vectors[50:90] = vectors[50]  # ties
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    bad = [(1000, None), (1001, [None] * 12), (1020, [float("nan")] * 12), (1040, [float("inf")] * 12)]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>")
    got = top_products.top_products(table, table.where("vec_id % 20 = 0"), top=7).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [v for v in np.lexsort((np.arange(300), -scores)) if v != q][:7]
        want |= {(q, r, int(v), int(scores[v])) for r, v in enumerate(best, 1)}
    assert {tuple(x) for x in got} == want and len(got) == len(want)


def test_repeated_and_very_large_vectors(spark, empty):
    rows = [(20, [1.0, 2.0])] * 3 + [(k, [k / 10, 1.0]) for k in range(21, 39)] + [(39, [1e8, 0.0]), (59, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_products.top_products(table, table.where("vec_id = 20").limit(1)).collect()
    assert len(got) == 20 and got[0][1:] == (1, 39, 64 * 64 * 10**8) and {x.vec_id for x in got} == {*range(21, 40), 59}
    assert top_products.top_products(table.limit(0), table).count() == 0


def test_a_proof_ends_the_search_early():
    rng = np.random.default_rng(6)
    queries = rng.integers(-30, 30, (5, 16))
    block = rng.integers(-2, 3, (4000, 16))
    block[:15] = np.repeat(queries, 3, axis=0)
    vector, query = top_products.search_block(block, queries, 3)
    assert len(vector) < 0.02 * 4000 * 5 and {(3 * q + k, q) for q in range(5) for k in range(3)} <= set(zip(vector, query))


def test_text_after_closed_svg_and_open_head_is_seen():
    def seen(html):
        return [x for x in main_text.Page(html).texts if x]

    assert seen("<body><p>one</p><svg class=icon /><p>two</p><svg><svg/><text>no</text></svg><p>three</p>") == ["one", "two", "three"]
    head = "<html><head><meta charset=utf-8><title>no</title><style>no</style><noscript><p>no</p></noscript>"
    for rest in ("<p>one</p>", "<svg/><p>one</p>", "one", "</head><body><p>one</p>", "<body><p>one</p></body>"):
        assert seen(f"{head}\n{rest}") == ["one"]


def test_few_pages_that_mark_their_article_are_found(spark):
    pages = [f"<div><p>page {k}</p><p>more</p></div>" for k in range(2000)]
    pages += [f"<nav>menu</nav><article><h1>title {k}</h1><p>some text, {k}.</p></article>" for k in range(3)]
    assert main_text.train_extractor(spark.createDataFrame([(x,) for x in pages], "html string"), sample=5) is not None


def test_main_text_without_what_surrounds_it(spark):
    rng = random.Random(2)

    def prose(n):
        return " ".join("".join(rng.choices("aeilnorst", k=5)) for _ in range(n)) + "."

    pages = [
        f"<html><body><nav><ul><li><a href=x>{prose(1)}</a></li></ul></nav><div class='ad'>{prose(8)}</div><article><h1>{prose(4)}</h1>"
        f"<p>{prose(40)}</p><p>{prose(60)}</p></article><footer>{prose(5)}</footer></body></html>" for _ in range(60)
    ]
    model = main_text.train_extractor(spark.createDataFrame([(x,) for x in pages], "html string"))
    body = [prose(50), prose(30), prose(45)]
    inside = f"<h1>A &amp; B</h1><p>{body[0]}<br>more\n  <i>text</i></p><p>{body[1]}<p>{body[2]}"
    layouts = [
        "<header>Our site</header><div id=main-menu><a href=x>Home</a> <a href=y>News</a></div><main>{}</main><aside class=sidebar>"
        "<a href=z>Related</a></aside><div class=comments><p>{}</p></div><form>Search <input></form>",
        "<div class=cookie-notice>We use cookies.</div><div class=content>{}</div><section id=comments><p>{}</p></section><script>x='<p>'</script>",
    ]
    sources = [x.format(inside, prose(30)) for x in layouts]
    table = spark.createDataFrame([*enumerate(sources), (2, None), (3, ""), (4, "<nav><a href=x>only</a></nav>")], "page_id long, html string")
    got = {x.page_id: x for x in main_text.extract_main_text(table, model).collect()}
    want = "\n".join(["A & B", f"{body[0]} more text", body[1], body[2]])
    assert [got[k].text for k in range(5)] == [want, want, "", "", ""]
    assert got[0].n_chars == len(want)
