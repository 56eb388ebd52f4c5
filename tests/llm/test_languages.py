import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
)
from tillhouse.llm import languages
from tillhouse.llm.steps import read_corpus_table

LANGUAGE_CODES = ("de", "en", "es")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        row(
            n,
            generate_text(n, 80, LANGUAGE_CODES[n % 3]),
            LANGUAGE_CODES[n % 3].upper() + "-x",
        )
        for n in range(90)
    ]
    # "it" and "pt" share the same training text, so only non-text signals can distinguish them.
    rows += [
        row(100 + n, generate_text(n, 80, "en").replace("t", "q"), code)
        for n in range(20)
        for code in ("it", "pt")
    ]
    return languages.fit_language_model(
        table(spark, [*rows, row(999, "x", None)]), per_language=20
    )


def test_text_only_accuracy_on_held_out_documents(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents")
    model = languages.fit_language_model(documents.filter("doc_id % 2 = 0"))
    signals_df = languages.extract_document_signals(
        documents.filter("doc_id % 2 = 1"), "lang"
    )
    predictions = languages.identify_languages(
        signals_df, model, keep=["lang"]
    ).collect()
    assert sum(r.text_language == r.lang for r in predictions) / len(predictions) > 0.95


def test_each_signal_resolves_ambiguous_text(spark, model):
    ambiguous_html = f"<p>{generate_text(77, 30).replace('t', 'q')}</p>"
    pages = [
        (1, "http://a.com/", f"<html class=x LANG='pt-BR'>{ambiguous_html}"),
        (2, "https://user@b.example.PT.:80/x", ambiguous_html),
        (3, "http://known.org/new", ambiguous_html),
        (4, "http://new.known.org/", ambiguous_html),
        (
            5,
            "http://a.de/",
            f'<html lang="de"><script>{generate_text(1, 200, "de")}</script>{generate_text(2, 30, "es")}',
        ),
        (6, None, "<p>这是一个完全不同的文字系统所写的句子</p>"),
        (7, "::", None),
        (
            8,
            "http://c.com/",
            f'<meta http-equiv="Content-Language" content="pt">{ambiguous_html}',
        ),
        *[
            (100 + n, f"http://known.org/{n}", f'<html lang="pt">{ambiguous_html}')
            for n in range(12)
        ],
        *[
            (200 + n, f"http://other.org/{n}", f'<html lang="it">{ambiguous_html}')
            for n in range(16)
        ],
    ]
    signals_df = languages.extract_page_signals(
        spark.createDataFrame(pages, "id int, url string, html string"), "id"
    )
    predictions = dict(
        collect_sorted_tuples(
            languages.identify_languages(signals_df, model, keep=["id"]),
            "id",
            "language",
        )
    )
    assert [predictions[page_id] for page_id in range(1, 9)] == [
        "pt",
        "pt",
        "pt",
        "pt",
        "es",
        "und",
        "und",
        "pt",
    ]


def test_posterior_matches_reference_bayes_rule(spark):
    def hash_trigrams(text: str) -> list[int]:
        padded = f" {text} ".encode()
        trigrams = [
            padded[i - 1 : i + 2] for i, byte in enumerate(padded) if byte != 32
        ]
        return [
            (int.from_bytes(trigram, "little") << 8) * 0x9E3779B1 % 2**32 >> 16
            for trigram in trigrams
        ]

    def signal_likelihood(signal_code: str | None, reliability: float) -> np.ndarray:
        return np.array(
            [
                reliability if code == signal_code else (1 - reliability) / 2
                for code in codes
            ]
        )

    codes = ("und", "de", "it")
    training_texts = {"de": generate_text(1, 4000), "it": generate_text(2, 4000)}
    trigram_counts = [Counter(hash_trigrams(text)) for text in training_texts.values()]
    hosts = ["a.x.de", "b.x.de", "y.de", "a.x.it", "z.org"]
    pages = [
        (n, generate_text(n, 2), hosts[n % 5], [None, "de", "it", "fr"][n % 4])
        for n in range(10, 40)
    ]
    page_probs = {}
    for page_id, text, _, declared in pages:
        frequencies = [
            [2**-16, *[counts[bucket] / counts.total() for counts in trigram_counts]]
            for bucket in hash_trigrams(text)
        ]
        smoothed_probs = 0.99 * np.array(frequencies) + 0.01 * 2**-16
        likelihood = np.prod(smoothed_probs, axis=0) ** (1 / 3) * signal_likelihood(
            declared, 0.9
        )
        page_probs[page_id] = likelihood / likelihood.sum()
    expected = {}
    for page_id, _, host, _ in pages:
        prior = np.full(3, 1 / 3)
        for depth in range(4):
            suffixes = {name: name.split(".")[::-1][:depth] for name in hosts}
            peer_ids = [
                p
                for p, _, other_host, _ in pages
                if p != page_id and suffixes[other_host] == suffixes[host]
            ]
            prior = (sum(page_probs[p] for p in peer_ids) + 5 * prior) / (
                len(peer_ids) + 5
            )
        posterior = (
            page_probs[page_id] * prior * signal_likelihood(host.split(".")[-1], 0.7)
        )
        expected[page_id, codes[posterior.argmax()]] = posterior.max() / posterior.sum()

    model = languages.fit_language_model(
        table(
            spark,
            [
                row(n, training_texts[code], code)
                for n, code in enumerate(training_texts)
            ],
        )
    )
    signals_df = spark.createDataFrame(
        pages, "id int, text string, host string, declared string"
    )
    predictions = languages.identify_languages(signals_df, model, keep=["id"]).collect()
    assert {(r.id, r.language): r.confidence for r in predictions} == pytest.approx(
        expected, rel=1e-4
    )
    assert min(expected.values()) < 0.7


def test_ties_resolve_to_first_language(spark, model):
    signals_df = languages.extract_document_signals(
        table(spark, [row(1, generate_text(77, 30).replace("t", "q"), None)]), "doc_id"
    )
    (prediction,) = languages.identify_languages(signals_df, model).collect()
    assert (prediction.language, prediction.confidence) == ("it", pytest.approx(0.5))


def test_model_supports_many_languages(spark):
    def make_text(code: str, seed: int) -> str:
        words = [
            "".join(
                random.Random(f"{code}{n}").choices("abcdefghijklmnopqrstuvwxyz", k=5)
            )
            for n in range(6)
        ]
        return " ".join(random.Random(seed).choices(words, k=40))

    codes = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=2)][
        :250
    ]
    model = languages.fit_language_model(
        table(spark, [row(n, make_text(code, 0), code) for n, code in enumerate(codes)])
    )
    unlabelled_df = table(
        spark, [row(n, make_text(code, 1), None) for n, code in enumerate(codes)]
    )
    predictions_df = languages.identify_languages(
        languages.extract_document_signals(unlabelled_df, "doc_id"), model
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "language") == sort_rows(
        enumerate(codes)
    )


def test_html_extraction_matches_exact_names_and_preserves_content(spark):
    expected_by_html = {
        "<nav-bar>Home</nav-bar><p>article</p>": ("Home article", None),
        "<nav><a>Home</a></nav>article<footer class=x>Imprint</footer >": (
            "article",
            None,
        ),
        "<nav>Home<p>article</p><nav>Next</nav><footer>Imprint": (
            "Home article Imprint",
            None,
        ),
        "<script src=x /><style-guide>article</style-guide><script>a < b": (
            "article",
            None,
        ),
        "if 1 < 2 the article stays, and 3 > 2": (
            "if 1 < 2 the article stays, and 3 > 2",
            None,
        ),
        '<html data-lang="fr" lang="en">': ("", "en"),
        '<html-view lang="fr"><meta content="de" http-equiv="content-language">': (
            "",
            "de",
        ),
        "<nav>"
        + "<b>x</b>" * 50_000
        + "</nav>"
        + "<nav>" * 50_000
        + "article": ("article", None),
    }
    pages_df = spark.createDataFrame(
        [(n, None, html) for n, html in enumerate(expected_by_html)],
        "id int, url string, html string",
    )
    actual = sorted(languages.extract_page_signals(pages_df, "id").collect())
    assert [(" ".join(r.text.split()), r.declared) for r in actual] == list(
        expected_by_html.values()
    )


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions_df = languages.identify_languages(
        languages.extract_document_signals(table(spark, EDGE_CASE_ROWS), "doc_id"),
        model,
    )
    predictions = collect_sorted_tuples(
        predictions_df, "doc_id", "language", "confidence"
    )
    assert sort_rows(r[:1] for r in predictions) == sort_rows(
        r[:1] for r in EDGE_CASE_ROWS
    )
    assert {
        (9001, "und", 1),
        (9002, "und", 1),
        (9003, "und", 1),
        (9006, "en", 1),
    } <= set(predictions)


def test_filter_drops_rejected_documents_and_corrects_labels(spark, model):
    rows = [
        row(1, generate_text(1, 40, "de"), "en"),
        row(None, generate_text(2, 40), None, None),
        row(3, "12 34 !"),
        row(4, None),
    ]
    documents = table(spark, rows + rows[:1])
    filtered_df = languages.filter_by_language(documents, model)
    assert collect_sorted_tuples(filtered_df, "doc_id", "lang") == [
        (1, "de"),
        (1, "de"),
        (None, "en"),
    ]
    assert filtered_df.columns == documents.columns
    assert collect_sorted_tuples(
        languages.filter_by_language(documents, model, wanted=["en"]), "doc_id"
    ) == [(None,)]


def test_handles_empty_input(spark, model):
    empty_df = table(spark, [])
    assert languages.fit_language_model(empty_df).languages == ("und",)
    assert languages.filter_by_language(empty_df, model).collect() == []
