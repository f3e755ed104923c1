import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from transitlens.llm import byte_pairs, personal_data, quality_score, queries, secrets
from transitlens.llm.language import fit_language_model, predict_language
from transitlens.llm.quality_score import PRIOR, marked_rows, score_documents
from transitlens.llm.spans import find_spans, listed, masked
from transitlens.llm.web_pages import extract_main_text, main_text

# Names, numbers, keys and texts here are made up for the tests.
PIECES = [
    "a", "b.c", "@", "@", "x-1", "."," ", "+", "1", "23", "4111111111111111", "255", "256", "-", "(", ")", "password", "TOKEN", "api_key",
    "apikey", "=", ":", '"', "'", "  ", "AKIA", "ABCDEFGHIJ1234567890", "0123456789abcdef", "deadbeef", "é", "\n", "://", "u:p@h.com",
]


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()]
    return 16 <= len(digits) <= 19 and sum(sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(digits[::-1])) % 10 == 0


def _plain_personal(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if _luhn(m[0])]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def _plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


@pytest.mark.parametrize(
    "find, plain, kinds",
    [(personal_data.find_personal_data, _plain_personal, personal_data.BASE_KINDS), (secrets.find_secrets, _plain_secrets, secrets.BASE_KINDS)],
)
def test_scanners_find_what_plain_patterns_find(find, plain, kinds):
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(40)))
        assert [s for s in find(text) if s[0] in kinds] == plain(text), text


def test_scanners_go_beyond_the_patterns():
    text = "see ftp://ann:pw@files.example.org, IBAN: DE89 3704 0044 0532 0130 00, not IBAN DE88 3704 0044 0532 0130 00"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_personal_data(text)] == [
        ("email", "pw@files.example.org"), ("login", "://ann:pw@files.example.org"), ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    text = "key gT7xQ2mLp9Zr4KdW8sVb3NcY6hFj1RtE beside XYXYXYXYXYXYXYXYXYXYXYXYXYXYXY, Donaudampfschifffahrtsgesellschaft and INTERNATIONALIZATION"
    assert [text[a:b] for _, a, b in secrets.find_secrets(text)] == ["gT7xQ2mLp9Zr4KdW8sVb3NcY6hFj1RtE"]


def test_spans_in_columns(spark):
    docs = spark.createDataFrame([(1, "é a@b.co, +1 (555) 010-9999"), (2, None), (3, ""), (4, "x" * 500_000)], "doc_id long, text string")
    found = find_spans(personal_data.find_personal_data, F.col("text"))
    got = docs.select("doc_id", listed(found).alias("spans"), masked(personal_data.find_personal_data, F.col("text")).alias("masked")).orderBy("doc_id").collect()
    assert [r["spans"] for r in got] == ["email:2:8,phone:10:27", "", "", ""]
    assert [r["masked"] for r in got] == ["é <email>, <phone>", None, "", "x" * 500_000]


def test_encoding_equals_the_reference_tokenizer(spark):
    path = queries.ranks_path()
    vocabulary, _ = byte_pairs.load_ranks(path)
    same = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", "a" * 3000, " " * 500 + "x", "日本語🙂 it's 1234567890", "\n\n\t \r\n é́ ﷺ", "!?=-" * 99, "<|endoftext|>"]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzéüñ中 .,'\n1") for _ in range(300)) for _ in range(50)]
    ranks = byte_pairs.ship_ranks(spark, path)
    ids = byte_pairs.encode(ranks, F.col("text"))
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = docs.select("doc_id", "text", ids.alias("ids")).withColumn("bytes", byte_pairs.decode(ranks, F.col("ids"))).collect()
    for row in got:
        assert row["ids"] == same.encode_ordinary(row["text"] or "") and bytes(row["bytes"]) == (row["text"] or "").encode()


def test_appending_extends_the_prefix_table():
    vocabulary, _ = byte_pairs.load_ranks(queries.ranks_path())
    last = vocabulary.extend(b" unbe", [])
    assert vocabulary.extend(b" unbelievablyzz", list(last)) == vocabulary.extend(b" unbelievablyzz", [])


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    right = predict_language(model, F.col("text"))["lang"] == F.col("lang")
    assert docs.where(held_out & F.col("lang").isNotNull()).agg(F.avg(right.cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the " * 90_000,)], "text string")
    got = odd.select(predict_language(model, F.col("text")).alias("p")).select("p.*").collect()
    assert [r["lang"] for r in got[:3]] == ["und"] * 3 and all(0 <= r["score"] <= 1 for r in got)


def test_without_labels_no_language_is_known(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = queries.document_languages(spark, f"{tmp_path}/some").collect()
    assert sorted((r["doc_id"], r["lang_pred"], r["score"]) for r in found) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert queries.document_languages(spark, f"{tmp_path}/none").collect() == []


def test_documents_like_the_target_score_below_zero(spark):
    rows = [(i, " ".join(["plain words in good order"] * 9) if i % 2 else "zq!xv?" * 40, 0) for i in range(40)] + [(50, None, 0), (51, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chosen int")
    got = {r["doc_id"]: r for r in score_documents(docs, docs.where("doc_id < 20 AND doc_id % 2 = 1")).collect()}
    assert len(got) == 42 and got[50]["difference"] is None and got[51]["n_tokens"] == 0
    assert all((got[i]["difference"] < 0) == (i % 2 == 1) for i in range(40))
    assert got[1]["difference"] == pytest.approx(got[1]["target_loss"] - got[1]["corpus_loss"])
    assert score_documents(docs.limit(0), docs).count() == 0


def _plain_losses(texts, chosen):
    """Mean loss of each text under both models, from counts in dictionaries."""
    split = [re.findall(r"[^\W\d_]+|\d+|[^\w\s]|_", (t or "").lower()) for t in texts]
    target = [words for words, good in zip(split, chosen, strict=True) if good]
    size, vocabulary = [sum(map(len, part)) for part in (target, split)], len({w for words in split for w in words})
    losses = []
    for part, n, weight in ((target, size[0], 1.0), (split, size[1], size[0] / size[1] if size[0] else 1.0)):
        pairs = Counter(pair for words in part for pair in zip(["", *words], words, strict=False))
        tokens, befores = Counter(), Counter()
        for (before, token), number in pairs.items():
            tokens[token] += number
            befores[before] += number

        def loss(before, token):
            share = (tokens[token] * weight + 1) / (n * weight + vocabulary)
            return -math.log((pairs[before, token] * weight + PRIOR * share) / (befores[before] * weight + PRIOR))

        losses.append([sum(map(loss, ["", *words], words)) / len(words) if words else None for words in split])
    return [len(words) for words in split], *losses


@pytest.mark.parametrize("block_bytes", [1, 900, 1 << 23])
def test_losses_equal_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(quality_score, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    words = ["red", "Fox", "fox", "runs", "42", "7", "!", ",", "дом", "élan", "_"]
    texts = [None, "", " ", "fox", *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)), "fox runs 7 " * 3000]
    for good in (lambda i: i % 3 == 1, lambda i: False):
        docs = spark.createDataFrame([(str(i), t, "x") for i, t in enumerate(texts)], "name string, text string, id string").repartition(3)
        target = spark.createDataFrame([(str(i),) for i in range(99) if good(i)] * 2 + [(None,)], "name string")
        got = {int(r["name"]): r for r in score_documents(docs, target, "name").collect()}
        number, target_loss, corpus_loss = _plain_losses(texts, [good(i) for i in range(len(texts))])
        assert [got[i]["n_tokens"] for i in range(len(texts))] == number
        assert [got[i]["target_loss"] for i in range(len(texts))] == pytest.approx(target_loss)
        assert [got[i]["corpus_loss"] for i in range(len(texts))] == pytest.approx(corpus_loss)


def test_scripts_without_spaces_are_told_apart(spark):
    docs = spark.createDataFrame([*enumerate(["red fox runs", "Red fox sleeps", "東京都", "京都東", "дом стоит", "мод стоит"])], "id long, text string")
    got = {r["id"]: r for r in score_documents(docs, docs.where("id IN (2, 4)"), "id").collect()}
    assert got[2]["difference"] < got[3]["difference"] and got[4]["difference"] < got[5]["difference"]
    assert [got[i]["n_tokens"] for i in range(6)] == [3, 3, 3, 3, 2, 2]


SITE = "<html><body><div><a>Home</a></div><div>Welcome to the site</div><div><p>{}</p><p>{}</p></div></body></html>"


def test_slots_that_vary_within_a_host_are_content(spark):
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p><b>One\n  two<br>three<div class='ad-box'>Buy</div><p>Four<form>mail</form></article><footer>f"
    rows = [(1, "http://h.example/1", SITE.format("First", "story")), (2, "http://h.example/2", SITE.format("Second", "tale")),
            (3, "http://h.example/3", article), (4, "http://h.example/4", None), (5, None, ""), (6, "no url", "<p>alone"), (6, "no url", "<p>alone")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((r["page_id"], r["text"]) for r in extract_main_text(pages).collect())
    texts = dict(got)
    assert len(got) == 7 and texts[3] == "A & B\nOne two three\nFour" and (texts[4], texts[5], texts[6]) == ("", "", "alone")
    assert main_text(rows[0][2], rows[1][2]) == "First\nstory"
    assert main_text("<div>" * 5000 + "deep", "<p>x") == "deep"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_what_some_pages_say_alike_is_no_template():
    page = "<article><h1>{0}</h1><p>{0} fell</p><h2>Summary</h2><p>{0} ends</p>{1}<div>Call us</div></article>"
    shared = "<p>Roads stay closed until Monday.</p>"
    texts = [page.format(word, shared if i < 3 else f"<p>{word} again</p>") for i, word in enumerate(("Rain", "Snow", "Wind", "Hail", "Fog", "Ice"))]
    assert main_text(*texts) == "Rain\nRain fell\nSummary\nRain ends\nRoads stay closed until Monday."


def test_text_that_a_host_repeats_inside_articles_is_template():
    page = "<body class='with-sidebar'><article><h1>{0}</h1><p>{0} happened.</p><div>Read our {1} on paper</div><p>The <b>{0}</b> end</p></article>"
    texts = [page.format(word, "news") for word in ("Rain", "Snow", "Wind", "Hail")]
    assert main_text(*texts) == "Rain\nRain happened.\nThe Rain end"
    assert main_text(page.format("Rain", "books"), *texts[1:]) == "Rain\nRain happened.\nRead our books on paper\nThe Rain end"


def test_deeply_nested_pages_keep_their_text():
    assert main_text("<div><article>first" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>last</article></div>") == "first\ndeep\nlast"


def test_copies_of_a_page_are_no_evidence_of_template(spark):
    story = "".join(f"<p>part {i} of one long story</p>" for i in range(9))
    page = "<div>Welcome to the site</div><div>{}</div>"
    copies = [page.format(story)] * 5 + [page.format(story + f"<p>edit {i}") for i in range(20)]
    rows = [(i, "http://h.example/", html) for i, html in enumerate([*copies, *(page.format(f"<p>{w} {w} {w} {w}") for w in "abcdefghijklmnop")])]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert not any("Welcome" in text for text in got.values())
    assert all(got[i].count("long story") == 9 for i in range(25)) and got[25] == "a a a a"
    assert main_text(copies[5], copies[6]).count("long story") == 9


def test_long_pages_are_aligned_past_an_inserted_element():
    def page(word, extra=""):
        rows = "".join(f"<div><p>{word} {i}</p></div><section><p>{word} {i}</p><p>Offer {i}</p></section>" for i in range(300))
        return f"<body>{extra}{rows}"

    text = main_text(page("one", "<section><p>new</p><p>own</p></section>"), page("two"))
    assert "Offer" not in text and text.count("one") == 600


@pytest.mark.parametrize("broadcast_ids", [10, 1 << 20])
def test_marks_of_target_rows_are_exact(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(quality_score, "BROADCAST_IDS", broadcast_ids)
    texts = spark.range(-3000, 3000).selectExpr("nullif(id, 5) AS id", "string(id) AS text")
    chosen = spark.range(-100, 4000, 7)
    got = marked_rows(texts.union(texts), chosen).collect()
    assert len(got) == 12_000 and sum(r["id"] is None for r in got) == 2
    assert sorted(r["id"] for r in got if r["chosen"]) == sorted(2 * [i for i in range(-100, 3000, 7) if i != 5])
    assert marked_rows(texts, chosen.limit(0)).where("NOT chosen").count() == 6000
