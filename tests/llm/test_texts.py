"""Language, boilerplate lines, page text and pseudonyms. All texts and personal values are made up for the tests."""

import os
import re
import time
import tracemalloc

import pytest

import corpus_pipeline
from termscope.llm import language, page_text, pseudonyms, site_lines
from termscope.llm.blocks import blocks_of


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    models = language.train(docs.where("doc_id % 4 <> 0"), per_language=60)
    found = language.identify(docs.where("doc_id % 4 = 0"), models).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert sum(r.lang_rejected for r in found) <= 0.02 * len(found)
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_kneser_ney_probabilities_add_up():
    words = language.Counter({"abab": 3, "ba": 2, "b": 1})
    grams, backoffs = language._estimate(words)
    models = language.LanguageModels(["x"], [language._columns([g], 0.0) for g in grams],
                                     [language._columns([b], 1.0) for b in backoffs], 1 / 3)
    # After "ab", the next character is a, b or the end. Ends are reached through all longer words.
    total = models.log_probabilities(["ab", "aba", "abb", "abab"])[:, 0]
    assert total[3] > total[2]
    import numpy as np
    codes, at, _ = language._padded(["ab" + c for c in "ab"] + ["ab"])
    last = [2, 6, 10]
    grams_at, contexts = language._grams(codes, at, 4), language._grams(codes, at - 1, 3)
    p = np.full((len(at), 1), 1 / 3)
    for n in range(1, 5):
        p = p * language._lookup(*models.backoffs[n - 1], contexts[n - 1], 1.0)
        p = p + language._lookup(*models.grams[n - 1], grams_at[n], 0.0)
    assert abs(p[last].sum() - 1) < 1e-6


def test_new_words_are_scored_in_little_memory():
    words = [f"{a}{b}{c}{d}" * 3 for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd" for d in "efghijklmnopqrstuvwx"]
    grams, backoffs = language._estimate(language.Counter(words[::50]))
    models = language.LanguageModels(["x"] * 20, [language._columns([g] * 20, 0.0) for g in grams],
                                     [language._columns([b] * 20, 1.0) for b in backoffs], 1 / 30)
    tracemalloc.start()
    (total, n), = language.Scorer(models)([" ".join(words)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 13 * len(words) and abs(total[0] - models.log_probabilities(words)[:, 0].sum()) < 1e-6 * abs(total[0])
    assert peak < 60e6


def test_language_of_odd_rows(spark, odd_documents):
    labelled = spark.createDataFrame([(k, t, lang) for k in range(20) for t, lang in
                                      (("the house and the garden " * 5, "en"), ("das haus und der garten " * 5, "de"))],
                                     "doc_id long, text string, lang string")
    models = language.train(labelled)
    rows = {r.doc_id: r for r in language.identify(odd_documents, models).collect()}
    assert all(rows[k].lang_pred == "und" and rows[k].lang_rejected and rows[k].lang_score == 0 for k in (0, 1, 2, 9))
    assert rows[3].lang_pred in ("en", "de") and rows[10].lang_rejected
    with pytest.raises(ValueError):
        language.identify(odd_documents.withColumnRenamed("host", "lang_pred"), models)
    # Without a labelled text there is nothing to learn, and no text has a known language.
    assert language.train(labelled.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd_documents, None).collect()} == {"und"}


@pytest.mark.parametrize("label", [None, "en"])
def test_documents_without_labelled_text_stay(spark, label):
    rows = [(1, "the house and the garden", None), (2, "élan", None), (3, "12 34", label), (4, "", None), (5, None, label)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, df, "")
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(k, f"own line {k}\n  Subscribe now \nmore {k}", "a", 1) for k in range(20)]
    rows += [(100 + k, f"Subscribe now\ntext {k}" if k < 6 else f"text {k}", "b", 1) for k in range(100)]
    rows += [(300 + k, "copied article\nsecond line", "b", 1) for k in range(100)]  # copies count as one page
    rows += [(500, None, None, 1), (501, "", None, 1), (502, "only\nonly", "c", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, total int")
    found = {r.doc_id: r for r in site_lines.drop_boilerplate(df, max_ratio=0.1, dropped_column="gone").collect()}
    assert len(found) == len(rows)
    assert found[3].text == "own line 3\nmore 3" and found[3].gone == 1
    assert all(found[r[0]].text == r[1] for r in rows[20:])
    assert site_lines.drop_boilerplate(df).columns == df.columns
    assert site_lines.drop_boilerplate(df.limit(0)).count() == 0


def test_boilerplate_only_pages_become_empty(spark):
    df = spark.createDataFrame([(k, "menu\nmenu" if k else f"menu\ntext {k}", "a") for k in range(2)]
                               + [(k, f"menu\ntext {k}", "a") for k in range(2, 30)], "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.gone) for r in site_lines.drop_boilerplate(df, dropped_column="gone").collect()}
    assert found[1] == ("", 2) and found[5] == ("text 5", 1)


def test_boilerplate_lines_of_different_frequency(spark):
    texts = {k: [f"own{k} " * 3 + " ".join(f"w{k}x{i}" for i in range(30))] for k in range(400)}
    for line, every in (("header", 2), ("menu", 25), ("license", 57), ("rare", 150)):
        for k in range(0, 400, every):
            texts[k].append(f"{line} of the site")
    df = spark.createDataFrame([(k, "\n".join(t), "a") for k, t in texts.items()], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate(df).collect()}
    assert found == {k: "\n".join(line for line in t if line.split()[0] not in ("header", "menu", "license"))
                     for k, t in texts.items()}


def test_edited_copies_keep_their_article(spark):
    article = [" ".join(f"a{n}x{i}" for i in range(12)) for n in range(30)]
    texts = {}
    for k in range(40):
        own = list(article)
        own[k % 30] += f" edit{k}"
        texts[k] = [*own, "footer of the site"]
    texts |= {k: [" ".join(f"w{k}x{i}" for i in range(30)), "footer of the site"] for k in range(100, 130)}
    df = spark.createDataFrame([(k, "\n".join(t), "a") for k, t in texts.items()], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate(df).collect()}
    assert found == {k: "\n".join(t[:-1]) for k, t in texts.items()}


def test_boilerplate_of_texts_with_windows_line_ends(spark, monkeypatch):
    texts = {k: f"own line {k}\r\n\r\n\tmenu of the site \r\n\u00a0\r\nmore {k}\r\n" for k in range(30)}
    df = spark.createDataFrame([(k, t, "a") for k, t in texts.items()], "doc_id long, text string, source string")
    wanted = {k: t.replace("\tmenu of the site \r\n", "") for k, t in texts.items()}
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate(df).collect()} == wanted
    monkeypatch.setattr(site_lines, "BROADCAST_LINES", 0)  # as for a table with very many such lines
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate(df).collect()} == wanted


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>x";</script></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy now</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n part.<br>Next&nbsp;line<p>Second &#233;&lt;b&gt;.
</article><footer>&copy; site</footer></body></html>"""


def test_blocks():
    found = blocks_of(PAGE)
    assert [b.text for b in found] == ["Home", "News", "Buy now", "Title & more", "First bold part. Next line",
                                       "Second é<b>.", "© site"]
    assert found[0].linked == 1 and "nav" in found[1].path and ".ad" in found[2].path
    assert blocks_of("a < b <") and blocks_of("") == [] and blocks_of("<p") != [] and blocks_of("<!-- open") == []


@pytest.mark.parametrize("part", ["<b ", "<!", "<script ", "<div>x", "<x>y", "<b \"", "<i '\"", "</p ", "<table>", "<p title='a\">"])
def test_broken_pages_are_read_in_linear_time(part):
    start = time.perf_counter()
    blocks_of(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 10


def test_text_in_deep_and_broken_elements():
    deep = blocks_of("<div>" * 300 + "inside" + "</div>" * 300 + "<footer>after</footer>")
    assert [b.text for b in deep] == ["inside", "after"] and deep[1].path == ("footer",)
    assert [b.text for b in blocks_of("<p class=\"a>one</p><p>two</p>")] == ["one", "two"]


def test_main_text_learned_from_long_pages(spark, data_root):
    """Pages made longer by repeating their blocks: none has fewer than 40,000 characters."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    long = pages.where("html LIKE '%<article%</article>%'").selectExpr(
        "page_id", "url", "regexp_replace(html, '(?s)(<article[^>]*>)(.*?)(</article>)', "
        "concat('$1', repeat('$2', 1 + int(40000 / greatest(1, length(html) - 200))), '$3')) AS html").where("length(html) > 33000")
    model = page_text.train(long.where("page_id % 2 = 0"), sample_rows=60)
    rows = long.where("page_id % 2 = 1").limit(60)
    found = {r.page_id: r.text for r in page_text.extract_text(rows, model).collect()}
    same = [found[r.page_id] == "\n".join(b.text for b in blocks_of(r.html) if "article" in b.path) for r in rows.collect()]
    assert len(same) > 20 and sum(same) >= 0.95 * len(same)


def test_main_text(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    model = page_text.train(pages.where("page_id % 2 = 0"), sample_rows=80)
    odd = spark.createDataFrame([(-1, None, None), (-2, "u", ""), (-3, "u", PAGE), (-4, "u", "<b>" * 9000)],
                                "page_id long, url string, html string")
    rows = pages.where("page_id % 2 = 1").unionByName(odd)
    found = {r.page_id: r for r in page_text.extract_text(rows, model).collect()}
    assert found[-1].text == found[-2].text == found[-4].text == ""
    assert found[-3].text == "Title & more\nFirst bold part. Next line\nSecond é<b>."
    same = total = 0
    for r in rows.where("page_id >= 0").collect():
        wanted = [b.text for b in blocks_of(r.html) if "article" in b.path]
        total, same = total + 1, same + (found[r.page_id].text == "\n".join(wanted))
        assert found[r.page_id].n_chars == len(found[r.page_id].text)
    assert same >= 0.98 * total


def test_labeller_gradients():
    import numpy as np
    rng = np.random.default_rng(0)
    model = page_text.BlockLabeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    pages = [(rng.normal(size=(n, page_text.FEATURES)), rng.integers(0, 2, n)) for n in (3, 5)]

    def loss():
        total = count = 0
        for x, y in pages:
            w = model.weights
            s = {d: model.states((x @ w[f"w{d}"] + w[f"c{d}"])[:, None], np.ones((len(x), 1, 1)), d) for d in "fb"}
            p = page_text._sigmoid(s["f"][:, 0] @ w["vf"] + s["b"][:, 0] @ w["vb"] + w["o"])
            total, count = total - np.log(np.where(y, p, 1 - p)).sum(), count + len(x)
        return total / count

    found = model._gradients(pages)
    for name, grad in found.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        step, old = 0.01, model.weights[name][at]
        model.weights[name][at] = old + step
        high = loss()
        model.weights[name][at] = old - step
        assert abs((high - loss()) / (2 * step) - grad[at]) < 0.02 * abs(grad[at]) + 1e-4, name
        model.weights[name][at] = old


VALUES = {
    "card": ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
    "account": ("DE89 3704 0044 0532 0130 00", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"),
    "date": ("1987-02-28", r"\d{4}-\d\d-\d\d"),
    "mail": ("jane.doe7@mail.example.com", r"[a-z]{4}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com"),
    "phone": ("+1 (555) 010-9999", r"\+1 \(5\d\d\) \d{3}-\d{4}"),
    "address": ("203.0.113.9", r"\d+\.\d+\.\d+\.\d+"),
    "social": ("078-05-1120", r"\d{3}-\d\d-\d{4}"),
    "secret": ("password=hunter2abc", r"password=[a-z]{6}\d[a-z]{3}"),
}


def test_pseudonyms_keep_format_and_links(spark, odd_documents):
    text = "; ".join(f"{k} {v}" for k, (v, _) in VALUES.items())
    plain = "order 1234567890123456 of 31.02.2020, version 1.2.3, 300.1.1.1 at 12:30"  # none of these is valid
    rows = [(1, text, 0), (2, f"again {text}", 0), (3, plain, 0), (4, None, 0), (5, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(df, b"key", count_column="count").collect()}
    assert found[2].text == f"again {found[1].text}" and found[1]["count"] == len(VALUES)
    assert re.fullmatch("; ".join(f"{k} {p}" for k, (_, p) in VALUES.items()), found[1].text)
    assert not any(v in found[1].text for v, _ in VALUES.values())
    card = re.sub(r"\D", "", found[1].text.split(";")[0])
    assert pseudonyms.luhn(card) % 10 == 0
    assert found[3].text == plain and found[4].text is None and found[5].text == ""
    other = pseudonyms.pseudonymize(df, b"other").first().text
    assert other != found[1].text
    same = pseudonyms.pseudonymize(odd_documents, b"key")
    assert same.columns == odd_documents.columns and same.exceptAll(odd_documents).count() == 0


@pytest.mark.parametrize("value, before, after", [
    ("+1 (826) 555-4081", "", " 190.137.223.204"), ("+1 (826) 555-4081", "call 12 ", " 190.13"),
    ("4111 1111 1111 1111", "", " 123"), ("4111111111111111", "", " 97.51.100.3"), ("4111-1111-1111-1111", "", " 7"),
    ("4111 1111 1111 1111", "123 ", ""), ("4111111111111111", "no 12 ", " 12.05.2020"),
    ("BE68 5390 0754 7034", "", " 1234"), ("BE68 5390 0754 7034", "77 ", " 12"),
])
def test_values_next_to_other_numbers(value, before, after):
    """All values are made up for the test."""
    worker = pseudonyms.Pseudonymizer(b"key")
    alone = worker.replace(value)[0]
    assert alone != value
    text = worker.replace(before + value + after)[0]
    assert text == before + alone + worker.replace(after)[0]


@pytest.mark.parametrize("text", [
    "The secret: patience and time.", "token: something else", "version 10.20.30.40", "v10.20.30.40", "at 12:30:45",
    "std::vector and a::b", "MAC 00:1A:2B:3C:4D:5E", "listens on ::1",
])
def test_texts_without_personal_values_stay(text):
    assert pseudonyms.Pseudonymizer(b"key").replace(text) == (text, 0)


@pytest.mark.parametrize("text, kept", [
    ("password=hunter2!abc$99 next", r"password=[a-z]{6}\d![a-z]{3}\$\d\d next"),
    ("password: correcthorse\nnext", r"password: [a-z]{12}\nnext"),
    ("secret: 'two#words' end", r"secret: '[a-z]{3}#[a-z]{5}' end"),
    ('pwd = "my long pass 7" end', r'pwd = "[a-z]{2} [a-z]{4} [a-z]{4} \d" end'),
    ("ghp_" + "a1B2" * 9, r"ghp_(?:[a-z]\d[A-Z]\d){9}"), ("sk_live_abcDEF123456", r"sk_live_[a-z]{3}[A-Z]{3}\d{6}"),
    ("host 2001:db8::8a2e:370:7334: down", r"host [0-9a-f:]+: down"),
    ("de89 3704 0044 0532 0130 00 und", r"de\d\d \d{4} \d{4} \d{4} \d{4} \d\d und"),
])
def test_secrets_and_addresses_are_replaced_whole(text, kept):
    """All values are made up for the test."""
    found, count = pseudonyms.Pseudonymizer(b"key").replace(text)
    assert count == 1 and found != text and re.fullmatch(kept, found)


def test_accounts_are_linked_in_either_case():
    worker = pseudonyms.Pseudonymizer(b"key")
    assert worker.replace("gb82west12345698765432")[0].upper() == worker.replace("GB82WEST12345698765432")[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutations_reach_every_value(size):
    assert sorted(pseudonyms.permute(k, size, b"k", "t") for k in range(size)) == list(range(size))
