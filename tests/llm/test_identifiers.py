"""Large, missing and repeated identifiers. All texts are made up for the tests."""

import os

import pytest

from hypotheca.llm import language_id, line_dedup, packing, secrets, simhash_dedup, web_archive

LARGE = 2 ** 53 + 1
LINES = "a line that repeats\n{}\na line that repeats"


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)


@pytest.fixture(scope="module")
def ids(spark):
    return documents(spark, [(LARGE, "some words here"), (None, "other words there"), (LARGE + 2, None)])


def test_large_identifiers_beside_a_null_stay_as_they_are(spark, ids):
    want = {LARGE, None, LARGE + 2}
    assert {r["doc_id"] for r in secrets.scan(ids).collect()} == want
    assert {r["doc_id"] for r in simhash_dedup.near_duplicate_groups(ids).collect()} == want
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    assert {r["doc_id"] for r in packing.pack(ids, path).collect()} == want
    known = ids.selectExpr("doc_id", "text", "'en' AS lang")
    assert {r["doc_id"] for r in language_id.identify(known, language_id.fitted_models(known)).collect()} == want


def test_large_page_identifiers_survive_the_archive(spark, tmp_path):
    html = "<p>" + "x" * 200
    pages = spark.createDataFrame([(LARGE, "u", html), (LARGE + 2, "u", html), (None, None, "short"), (1, "u", "other" * 50)],
                                  "page_id bigint, url string, html string").coalesce(1)
    folder = str(tmp_path / "archives")
    got = {r["page_id"]: r["refers_to"] for r in web_archive.read_records(web_archive.write_archives(pages, folder), folder).collect()}
    assert got == {LARGE: None, LARGE + 2: LARGE, None: None, 1: None}


def test_texts_of_a_repeated_identifier_lose_their_own_lines_only(spark):
    docs = documents(spark, [(1, LINES.format("first of all texts")), (2, LINES.format("only here, in two")), (2, "kept line number one\nkept line number two")])
    kept = sorted(r["kept_text"] for r in line_dedup.deduplicate_lines(docs).collect())
    assert kept == [LINES.format("first of all texts"), "kept line number one\nkept line number two", "only here, in two"]


def test_near_duplicates_keep_one_row_per_group_and_all_clean_texts(spark):
    words = [f"word{i}" for i in range(300)]
    near, other = " ".join(words), " ".join(reversed(words))
    docs = documents(spark, [(1, near), (2, near), (2, other), (None, near), (3, "quite another text"), (3, "quite another text"), (None, "a last text")])
    left = sorted((r["text"], r["doc_id"]) for r in simhash_dedup.deduplicate(docs).collect())
    assert left == sorted([(near, 1), (other, 2), ("quite another text", 3), ("a last text", None)], key=lambda r: r[0])


def test_number_signs_are_no_letters():
    assert language_id.words_of("½ ² 12 Ⅷ") == [] and language_id.words_of("½cup naïve") == ["cup", "naïve"]
