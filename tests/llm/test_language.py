"""Language identification tests using synthetic pages and URLs."""

import pytest
from pyspark.sql import functions as F

from hopline.llm import queries, urls
from hopline.llm.language import (
    declared_language,
    identify_languages,
    train_text_model,
    extract_visible_text,
)
from hopline.sources.tables import table
from tests.support import collect_by_key, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SENTENCES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann zurück in den wald",
    "en": "the quick brown fox jumps over the lazy dog and then runs back into the woods",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et retourne dans la forêt",
}


@pytest.fixture(scope="module")
def model(frame):
    return train_text_model(
        frame(
            [*SENTENCES.items(), (None, "skipped"), ("EN", None)],
            "lang string, text string",
        )
    )


def test_identifies_held_out_documents_from_text_alone(spark, data_root):
    documents_df = table(spark, f"{data_root}/sf0.01", "documents")
    pages_df = documents_df.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html", "lang"
    )
    held_out_df = pages_df.filter("page_id % 2 = 1")
    result_df = identify_languages(
        held_out_df, train_text_model(documents_df.filter("doc_id % 2 = 0"))
    ).join(held_out_df, "page_id")
    assert result_df.agg(F.avg(F.expr("int(language = lang)"))).first()[0] > 0.97


def test_query_matches_language_in_url_path(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    page_urls = collect_by_key(table(spark, data_dir, "pages"), "page_id", "url")
    actual = collect_by_key(
        queries.page_languages(spark, data_dir), "page_id", "language"
    )
    assert actual.keys() == page_urls.keys()
    assert sum(
        f"/{actual[page_id]}/" in url for page_id, url in page_urls.items()
    ) > 0.97 * len(page_urls)


def test_each_signal_determines_language_when_others_are_absent(
    frame, model, as_if_huge
):
    crawl = [
        (f"http://www.{site}.test/", SENTENCES[site[:2]])
        for site in ("de1", "fr1", "en1", "en2")
    ] * 12
    crawl += [("http://english.fr1.test/", SENTENCES["en"])] * 6
    cases = {
        ("http://www.de1.test/empty", ""): "de",
        ("http://new.de1.test/", ""): "de",
        ("http://english.fr1.test/", ""): "en",
        ("http://unknown.test/", ""): "en",
        ("http://unknown.fr/", ""): "fr",
        ("http://other.test/", '<html lang="DE-at">'): "de",
        ("http://www.de1.test/", f'<html lang="en"><p>{SENTENCES["fr"]}'): "fr",
    }
    pages_df = frame(
        [(n, *page) for n, page in enumerate([*cases, *crawl])], PAGES_SCHEMA
    )
    actual = collect_by_key(
        identify_languages(pages_df, model), "page_id", "language", "confidence"
    )
    assert [actual[n][0] for n in range(len(cases))] == list(cases.values())
    assert actual[6][1] > actual[0][1] >= actual[1][1] > actual[3][1] > 1 / 3


def test_overrides_declared_language_when_crawl_contradicts_it(frame, model):
    crawl = [f"<html lang=en>{SENTENCES['de']}"] * 60 + [SENTENCES["en"]] * 60
    pages_df = frame(
        [(n, None, html) for n, html in enumerate(["<html lang=en>", *crawl])],
        PAGES_SCHEMA,
    )
    assert (
        collect_by_key(identify_languages(pages_df, model), "page_id", "language")[0]
        == "de"
    )


def test_parses_html_and_hostnames(frame):
    html = '<meta http-equiv="Content-Language" content="fr-CA"><SCRIPT>a="</p>"</script><!-- b -->1 < 2&amp;<style>c'
    page_df = frame([(html,)], "html string")
    assert collect_sorted_rows(
        page_df.select(declared_language("html"), F.trim(extract_visible_text("html")))
    ) == [("fr", "1 < 2")]
    expected = {
        "a.b.co.uk": ("b.co.uk", "uk"),
        "a.b.test": ("b.test", "test"),
        "10.0.0.1": ("10.0.0.1", None),
    }
    hosts_df = frame([(host,) for host in expected], "host string")
    parsed_df = hosts_df.withColumns(
        {"site": urls.site("host"), "suffix": urls.suffix("host")}
    )
    assert collect_by_key(parsed_df, "host", "site", "suffix") == expected


def test_handles_edge_case_rows(frame, model, cluttered):
    long_html = "<p>1</p>" * 100_000 + SENTENCES["fr"]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<"),
        (3, "a.test", long_html),
        (3, "a.test", long_html),
    ]
    actual = collect_sorted_rows(
        identify_languages(cluttered(frame(rows, PAGES_SCHEMA)), model),
        "page_id",
        "language",
        "text_language",
    )
    assert actual == [
        (1, "fr", None),
        (2, "fr", None),
        (3, "fr", "fr"),
        (3, "fr", "fr"),
        (None, "fr", None),
    ]
    tied_df = identify_languages(frame(rows[:1], PAGES_SCHEMA), model)
    assert collect_sorted_rows(tied_df, "language", "confidence") == [
        ("de", pytest.approx(1 / 3))
    ]


def test_handles_empty_input(frame, model):
    assert collect_sorted_rows(identify_languages(frame([], PAGES_SCHEMA), model)) == []
    untrained_model = train_text_model(frame([], "lang string, text string"))
    assert collect_sorted_rows(
        identify_languages(frame([(1, "a.fr", "le")], PAGES_SCHEMA), untrained_model),
        "language",
    ) == [(None,)]
