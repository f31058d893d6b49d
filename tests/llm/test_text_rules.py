"""Personal data, quality counts, toxicity and page text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feelink.llm.page_text import main_text, page_text
from feelink.llm.personal_data import personal_data, personal_data_report
from feelink.llm.quality import quality_verdicts
from feelink.llm.toxicity import grammar_from_labels, learn_grammar, toxicity_scores


def _luhn(digits: str) -> bool:
    doubled = [int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(digits))]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


# Plain patterns with the checks that their matches must pass.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda one: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda one: max(map(int, one.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda one: 16 <= len(_digits(one)) <= 19 and _luhn(_digits(one))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda one: 8 <= len(_digits(one)) <= 15),
}

# Contact data made up for the test.
PRIVATE = [
    "🎉 a.b+c@mail.example.org, a@b.c_d@e.fg x@y @z.com q@r-.s.t",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 1.2.3 9.9.9.9999999999999999999999999999999999999999",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111110000 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1",
    "+1 (555) 010-9999 +1 2 +123456789012345678 ++44 20 7946 0000.",
    "IBAN GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33",
    "call 020 7946 0000 but not 020 7946 0000000000",
    "9" * 50_000,
    "a" * 50_000 + "@",
    "a.b" * 20_000,
    None,
    "",
]


def test_personal_data_equals_plain_patterns(spark, odd_dir):
    odd = [row.text for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    texts = PRIVATE + odd
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("email", F.lit("clash"))
    for row in personal_data(documents).collect():
        text = texts[row.doc_id] or ""
        if row.doc_id in (6, 7, 8):  # the plain patterns take quadratic time on these
            assert not any(row[kind] for kind in PATTERNS)
            continue
        for kind, (pattern, check) in PATTERNS.items():
            expected = [one.span() for one in re.finditer(pattern, text) if check(one[0])]
            assert [tuple(span) for span in row[kind]] == expected, (kind, text[:200])
    found = {row.doc_id: row for row in personal_data(documents.where("doc_id < 6")).collect()}
    assert len(found[4].iban) == 1 and len(found[5].local_phone) == 1 and not found[3].local_phone


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, followed by words in capitals or by more digits.
    texts = [
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX",
        "pay NO93 8601 1117 947 NOW or FR1420041010050500013M02606 TODAY",
        "DE89 3704 0044 0532 0130 001",
        "DE89 3704 0044 0532 0130 01 BIC",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [texts[row.doc_id][start:end] for start, end in row.iban] for row in personal_data(documents).collect()}
    assert found == {
        0: ["DE89 3704 0044 0532 0130 00"],
        1: ["NO93 8601 1117 947", "FR1420041010050500013M02606"],
        2: [],
        3: [],
    }


def test_personal_data_report_lists_spans_by_kind(spark, small_dir):
    for row in personal_data_report(spark, small_dir).where("spans <> ''").collect():
        kinds = [span.split(":")[0] for span in row.spans.split(",")]
        assert kinds == sorted(kinds, key=["email", "ip", "card", "phone", "iban", "local_phone"].index)
        assert Counter(kinds)["email"] == row.n_email


def _quality(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_brute_force(spark, odd_dir):
    texts = [row.text for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    texts += [None, "", "one", "one two three", "a a a", "a b c a b c", "x y z #\n\n \nq\nq", "w " * 30_000]
    documents = spark.createDataFrame([(at, text, None, "s") for at, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = quality_verdicts(documents).collect()
    assert len(found) == len(texts)
    for row in found:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == _quality(texts[row.doc_id] or "")
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.kept and row.base_failed)
    assert quality_verdicts(documents.limit(0)).count() == 0


def test_quality_keeps_good_texts_and_rejects_junk(spark, data_root):
    folder = f"{data_root}/sf0.1"
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    labelled = verdicts.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    share = {row.quality: row.kept for row in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.05


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.where("held_out").groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right"))
    share = {row.toxic: row.right for row in right.collect()}
    assert share[0] > 0.98 and share[1] > 0.85


def test_patterns_weigh_by_their_clause():
    grammar = learn_grammar([])
    insult, aimed = grammar.score("what a total idiot"), grammar.score("you are an idiot")
    denied, quoted = grammar.score("he is not an idiot"), grammar.score("she once said idiot")
    assert aimed > insult > max(denied, quoted) > grammar.score("a fine day") == grammar.score("")
    assert grammar.patterns("not now, you idiot!") == {"insult at someone": 1}


# Sentences made up for the test.
AIMED = [
    "you are an idiot",
    "I will kill you",
    "we are going to hurt them tonight",
    "du bist ein Trottel",
    "tu es un connard",
    "eres un pendejo",
    "They said it was fine, but you are a moron.",
    "Not today, you worthless idiot!",
]
DENIED_OR_QUOTED = [
    "he is not an idiot",
    "you are not stupid at all",
    "She said he called her an idiot.",
    "my brother wrote that you are a moron",
    "Du bist kein Trottel.",
    "tu n'es pas un connard",
    "I would never hurt you.",
    "how to kill a process that hangs",
]


def test_clauses_decide_between_the_same_words(spark, data_root, monkeypatch):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    for grammar in (learn_grammar([]), grammar_from_labels(documents, labels).value):
        assert all(grammar.score(text) >= 0.5 for text in AIMED)
        assert all(grammar.score(text) < 0.5 for text in DENIED_OR_QUOTED)
        with monkeypatch.context() as without:
            for transducer in ("NEGATING", "QUOTING", "AIMING"):
                without.setattr(f"feelink.llm.toxicity.{transducer}", {})
            assert sum(grammar.score(text) >= 0.5 for text in DENIED_OR_QUOTED) >= 6
            assert sum(grammar.score(text) < 0.5 for text in AIMED) == 2  # threats count only when aimed at someone


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav>Menu</nav><article><h1>T</h1><p>a&nbsp;b\n <b>c</b>d<br>e<p>f</article><footer>x</footer>", "T\na b cd e\nf"),
        ("<script>var t='</p>';</script><style>p{}</style><form><p>Name</p></form>", ""),
        (
            "<div class='sidebar'><p>" + "side " * 50 + "</p></div><div id=c><p>" + "main text " * 40 + "</p><p>short</p></div>",
            ("main text " * 40).strip() + "\nshort",
        ),
        (  # a heading beside the body, and a body split over two parts
            "<div><a href=x>Home</a></div><div><h1>" + "Title " * 20 + "</h1><div><p>" + "one " * 90 + "</p></div><div><p>"
            + "two " * 30 + "</p></div></div>",
            "\n".join([("Title " * 20).strip(), ("one " * 90).strip(), ("two " * 30).strip()]),
        ),
        (  # a story outside the article element, which only holds a teaser
            "<div><article><p>" + "read more " * 9 + "</p></article></div><div><h1>Title</h1><p>" + "long story " * 90 + "</p><p>"
            + "its end " * 50 + "</p></div>",
            "\n".join(["Title", ("long story " * 90).strip(), ("its end " * 50).strip()]),
        ),
        ("<div class='page has-sidebar'><article><p>story</p></article></div>", "story"),
        ("<div class='sidebar'><article><p>a longer story</p></article></div><p>other</p>", "a longer story"),
        ("<div class=social><article>one</article></div><div class=social><article>two</article></div>", "one\ntwo"),
        ("<div class='widget'><p>" + "main text " * 40 + "</p></div><p>short</p>", ("main text " * 40).strip()),
        (
            "<article><h2 id='related-work'>Work</h2><section id='social-history'><p>past</p></section><h2 id=social>Now</h2>"
            "<p>text <span class='ad'>buy</span> on</p></article>",
            "Work\npast\nNow\ntext on",
        ),
        ("<article><p>story</p></article><div class='related'><article><p>next</p></article></div>", "story"),
        ("<article><p>story</p><section class='comments'><p>first!</p></section></article>", "story"),
        ("<p>unclosed <b>bold<p>next</i></div>", "unclosed bold\nnext"),
    ],
)
def test_page_text(html, text):
    assert main_text(html) == text


def test_page_text_column_takes_null_and_deep_pages(spark):
    pages = spark.createDataFrame([(None,), ("<div>" * 3000 + "deep" + "</div>" * 3000,)], "html string")
    assert [row.t for row in pages.select(page_text(F.col("html")).alias("t")).collect()] == ["", "deep"]
