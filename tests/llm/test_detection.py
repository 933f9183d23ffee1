"""Personal data, secrets, languages, quality and benchmark passages.

Credentials, addresses and numbers below are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from hypotheca.llm import decontaminate, language_id, personal_data, quality, secrets

SCHEMA = "doc_id bigint, text string, lang string, spans int"
ODD_TEXTS = ["", None, "a@b.com_x@d.org a@b", "1.2.3.4.5 300.1.1.1 +1 (555) 123-4567 😀 4111-1111 1111 1111 x",
             "a@b.co@c.org,+49.30.1234567", "9" * 3000, "1 " * 20000, "a." * 20000, "😀a@b.cc " * 3000,
             "+++1 555 123 4567+1 555 123 4567", "x@y..z x@y.z.", "4111111111111111 1.2.3.4"]


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, 1) for i, t in enumerate(texts)], SCHEMA)


def luhn(digits):
    doubled = [int(c) * (i % 2 + 1) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def strict_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_strict_personal_data_matches_the_plain_patterns(spark):
    for row in personal_data.find_personal_data(documents(spark, ODD_TEXTS)).collect():
        want = strict_spans(ODD_TEXTS[row["doc_id"]] or "")
        assert row["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert set(want.split(",")) - {""} <= set(row["spans"].split(","))


def test_trees_find_phone_numbers_without_country_code(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randint(100, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"see +1 {number()} or part {rng.randint(10 ** 9, 10 ** 10)} today" for _ in range(200)] + ["ring 1 (555) 123-4567 now"]
    last = personal_data.find_personal_data(documents(spark, texts)).where("doc_id = 200").first()
    assert (last["n_phone"], last["spans"]) == (0, "phone:5:21")


def test_common_national_numbers_are_found_one_by_one(spark):
    rng = random.Random(3)
    number = lambda: f"{rng.randint(100, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"see {'+1 ' * (i % 10 == 0)}{number()} or part {rng.randint(10 ** 9, 10 ** 10 - 1)} today" for i in range(200)]
    texts += ["ring 555-123-4567 555-987-6543 now", "pay 4111 1111 1111 1111 12 now", "ask ann (at) mail.example (dot) org", "part 5551234567"]
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(spark, texts)).where("doc_id >= 200").collect()}
    assert got == {200: "phone:5:17,phone:18:30", 201: "card:4:23", 202: "email:4:35", 203: ""}


def test_trees_judge_candidates_of_every_kind(spark):
    """Precision and recall of the spans beyond the strict patterns, on made-up texts with known personal data."""
    rng = random.Random(7)
    digits = lambda n: "".join(rng.choices("123456789", k=n))
    part = lambda: str(rng.randint(1, 255))
    card = lambda: next(c for c in iter(lambda: "4" + digits(15), None) if luhn(c))
    dotted = lambda c: ".".join(c[i:i + 4] for i in range(0, 16, 4))
    written = [lambda: f"ann{digits(2)}@mail.example.org", lambda: ".".join(part() for _ in range(4)), card,
               lambda: f"+1 {digits(3)}-{digits(3)}-{digits(4)}"]
    hidden = [lambda: f"ann{digits(2)} (at) mail.example (dot) org", lambda: "[.]".join(part() for _ in range(4)), lambda: dotted(card()),
              lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"]
    others = [lambda: f"part {digits(10)}", lambda: f"row {digits(2)} {digits(2)} {digits(2)} {digits(3)}", lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}"]
    texts, want = [], set()
    for i in range(400):
        kind, value = i % 4, hidden[i % 4]()
        start = f"see {written[kind]()} and {rng.choice(others)()} or "
        texts.append(start + value + " today")
        want.add((i, f"{personal_data.KINDS[kind]}:{len(start)}:{len(start) + len(value)}"))
    got = {(r["doc_id"], span) for r in personal_data.find_personal_data(documents(spark, texts)).collect()
           for span in set(r["spans"].split(",")) - set(strict_spans(texts[r["doc_id"]]).split(","))}
    assert len(got & want) / len(want) >= 0.95
    assert len(got & want) / len(got) >= 0.9


def test_secrets_follow_constants_to_sensitive_names(spark):
    text = 'K = "q7Rz81LmPx02Vt"\nretries = 3\nDB_PASSWD_VALUE = K\ncolour = "q7Rz81LmPx02Vu"\napi_key: abcdefgh1234\nhash deadbeefdeadbeef'
    start = text.index("q7Rz81LmPx02Vt")
    row = secrets.scan(documents(spark, [text])).first()
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert f"literal:{start}:{start + 14}" in row["spans"].split(",")
    assert str(text.index("q7Rz81LmPx02Vu")) not in row["spans"]


@pytest.mark.parametrize("declaration", [
    'API_KEY: str = "{}"', 'const token: string = "{}";', "let token: string | null = '{}'", 'token: Optional[str] = "{}"',
    'secret: Map<string, string> = "{}"', "const TOKEN: &'static str = \"{}\";", 'const apiKey string = "{}"'])
def test_typed_declarations_keep_their_secret(declaration):
    text = declaration.format("q7Rz81LmPx02Vt")
    start = text.index("q7Rz")
    assert (start, 3, start + 14) in secrets.find_secrets(text)[1]


def test_phrases_count_under_names_of_secrets_only():
    phrase = "correct horse battery staple"
    assert secrets.find_secrets(f'passphrase = "{phrase}"')[1] == [(14, 3, 14 + len(phrase))]
    assert secrets.find_secrets(f'session_title = "{phrase}"\nif token:\n    colour = "q7Rz81LmPx02Vt"')[1] == []


def test_secrets_of_odd_texts(spark):
    texts = [None, "", "token" * 30000, "a=b;b=a;a=b;password=a", "AKIA" + "A" * 13, "AKIA" + "A" * 14]
    rows = sorted(secrets.scan(documents(spark, texts)).collect())
    assert [r["n_access"] for r in rows] == [0, 0, 0, 0, 0, 1]
    assert rows[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_languages_of_held_out_documents(spark):
    vocabulary = {"en": "the thing other weather northern what which".split(), "nl": "het deze wijzer schrijft vijf zijn ijs".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for i, lang in enumerate(["en", "nl"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 :-)", "nl"), (902, "the thing", None)],
                                 "doc_id bigint, text string, lang string")
    models = language_id.fitted_models(docs)
    got = {r["doc_id"]: r for r in language_id.identify(docs, models).collect()}
    assert all(got[i]["lang_pred"] == lang and 0.5 < got[i]["score"] <= 1 for i, _, lang in rows)
    assert (got[900]["lang_pred"], got[901]["lang_pred"], got[902]["lang_pred"]) == ("und", "und", "en")


def test_ngram_probabilities_sum_to_one(spark):
    words = ["abba", "baba", "cab"]
    docs = documents(spark, [" ".join(words)] * 3, "xx")
    models = language_id.train(language_id.ngram_counts(docs))
    import numpy as np
    ends = [ord(c) for c in "abc" + language_id.END]
    for context in ("\x02\x02\x02", "\x02ba", "bab"):
        rows = np.array([[*map(ord, context), e] for e in ends], np.uint32)
        assert 0.8 < np.exp(models.log_probabilities(rows)).sum() <= 1.0001


def test_rare_ngrams_stay_in_large_models(spark):
    counts = language_id.ngram_counts(documents(spark, ["the " * 60_000, "ýq"], "xx"))
    assert dict(zip(counts["gram"], counts["n"]))["\x02ýq\x03"] == 1


def test_quality_of_held_out_documents(spark):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choices("the thing was on and in there over land".split(), k=40))
    bad = lambda: " | ".join(rng.choices("xqz vvk ZZT ### &&& kkp".split(), k=40))
    rows = [(i, bad() if i % 3 == 0 else good(), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(999, None, None)], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(998, None)], "doc_id bigint, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {999} == {i for i, _, q in rows if q}


def test_short_items_are_found_in_long_documents(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]
    filler = lambda n: " ".join(rng.choices(words, k=n))
    items = [filler(n) for n in (5, 12, 30, 60)] + ["", None]
    most = items[2].split()
    texts = [filler(20000) + f" {items[0]} " + filler(50), items[1].upper().replace(" ", ", "), filler(50),
             filler(9) + " " + " ".join(most[:27]) + " " + filler(9), " ".join(most[:15]), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id bigint, text string")
    docs = documents(spark, texts)
    pairs = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontaminate.contaminated_pairs(docs, benchmark).collect()}
    assert pairs == {(0, 0): 1.0, (1, 1): 1.0, (3, 2): pytest.approx(23 / 26)}
    clean = decontaminate.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {2, 4, 5, 6}


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert personal_data.find_personal_data(docs).count() == 0
    assert secrets.scan(docs).count() == 0
    assert language_id.identify(docs, language_id.fitted_models(docs)).count() == 0
    assert quality.keep_good(docs, labels).count() == 0
    assert decontaminate.contaminated_pairs(docs, benchmark).count() == 0
    some = documents(spark, ["text"])
    assert quality.keep_good(some, labels).count() == decontaminate.decontaminate(some, benchmark).count() == 1
