"""Very long texts. All of them, secrets included, are made up for the tests."""

import random
import time

import pytest

from tripgrid.llm import secret_scan, token_counts, url_rules


@pytest.fixture(scope="module")
def ranks(spark):
    return secret_scan.read_ranks(spark, secret_scan.default_vocabulary())


@pytest.fixture(scope="module")
def encoding(ranks):
    return secret_scan.tokenizer(ranks)


def test_many_digests_in_one_text(encoding):
    rng = random.Random(1)
    ids = [f"{rng.getrandbits(96):024x}" for _ in range(50_000)]
    start = time.monotonic()
    found = secret_scan.find_spans(" ".join(ids), encoding)
    assert found == [(25 * i, 2, 25 * i + 24) for i in range(len(ids))]
    assert time.monotonic() - start < 20


def test_random_strings_around_other_secrets(encoding):
    token = "qZ7xK2vWp9Jt" + "0123456789abcdef" + "XrT4mQ8sLw3Y"
    assert [(k, a, b) for a, k, b in secret_scan.find_spans(f"see {token} there", encoding)] == [(3, 4, 4 + len(token)), (2, 16, 32)]
    assert secret_scan.find_spans("key Zq8xK2vWp9JtR4mX", encoding) == [(4, 3, 20)]
    plain = "export_database_password=Qz8xK2vWp9JtR4mX"
    assert [k for _, k, _ in secret_scan.find_spans(plain, encoding)] == [0]
    for plain in ("an international/organisation_directory", "Schpfgegebeunger", "ERSCHSCHBERBERTZ"):
        assert secret_scan.find_spans(plain, encoding) == []


def test_long_blanks_are_encoded_like_short_ones(encoding, monkeypatch):
    texts = ["a" + " " * 300 + "b", " " * 300, "\n" * 300 + "x", "x \t\n" * 90 + " " * 200 + "\x1c" + " " * 200 + "\ny", "é　" * 5 + "　" * 200]
    monkeypatch.setattr(token_counts, "BLANKS", token_counts.re.compile(token_counts.BLANKS.pattern.replace("10000", "100")))
    for text in texts:
        assert token_counts.encode(text, encoding) == encoding.encode_ordinary(text)


def test_a_million_blanks(spark, ranks):
    docs = spark.createDataFrame([(1, "a" + " " * 10**6 + "b\nc")], "doc_id long, text string")
    rows = token_counts.count_tokens(docs, ranks).orderBy("section").collect()
    assert [r.start_byte for r in rows] == [0, 10**6 + 3] and rows[1].n_tokens == 1


def test_long_paths(spark):
    urls = [(1, "http://a.net/en/" + "x" * 10**6), (2, "http://a.net/" + "e" * 10**6)]
    rules = spark.createDataFrame([("net", "/en/x", "block"), ("a.net", "/e", "allow")], "host string, path string, verdict string")
    got = {r.page_id: r.rule for r in url_rules.judge(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert got == {1: "net/en/x", 2: "a.net/e"}
