"""Secrets, token counts and pseudonyms against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from contrail.llm import pseudonyms, secret_scan, token_counts

KEY = b"a key made up for tests"


def plain_spans(data: bytes) -> list[tuple[int, int, int]]:
    value = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
    return sorted([(m.start(), 0, m.end()) for m in value.finditer(data) if len(m[2]) >= 6]
                  + [(m.start(), 1, m.end()) for m in re.finditer(rb"AKIA[A-Z0-9]+", data) if len(m[0]) >= 20]
                  + [(m.start(), 2, m.end()) for m in re.finditer(rb"[0-9a-f]+", data) if len(m[0]) >= 24])


def test_spans_equal_those_of_single_patterns():
    scanner = secret_scan.Scanner(*secret_scan.compile_rules(secret_scan.RULES))
    # Invented fragments that begin, continue and break off credentials.
    parts = [b"token", b"secret", b"api_key", b"PASSWORD", b"passwd", b"=", b":", b" ", b'"', b"abc", b"0123456789abcdef",
             b"AKIA", b"ABCDEFGHIJ", b"\n", b"x", b"-", "é".encode(), b"sec", b"f"]
    random.seed(3)
    for _ in range(4000):
        data = b"".join(random.choices(parts, k=random.randint(0, 22)))
        assert [s for s in scanner.spans(data) if s[1] < 3] == plain_spans(data), data


def test_secret_offsets_are_code_points(spark):
    # Both credentials are made up.
    text = "é\U0001f9ea token = abcdef12 ghp_" + "A1" * 20
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")) \
        .orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in found[0].spans] == [
        ("assign", "token = abcdef12"), ("github", "ghp_" + "A1" * 20)]
    assert found[1].spans == []


def test_secret_report_digest(spark, data_dir):
    row = secret_scan.run_secret_scan(spark, f"{data_dir}/sf0.01").filter("n_hex > 0").first()
    base = [s for s in row.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
    assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (token_counts.PrefixCounter(token_counts.load_vocabulary(path)),
            sentencepiece.SentencePieceProcessor(model_file=path))


def test_token_counts_equal_the_library(tokenizer):
    counter, library = tokenizer
    random.seed(1)
    parts = ["  ", " ", "\n", "\t", "the", "é", "\U0001f9ea", "ab", "<s>", "</s>", "<0x0A>", "▁", "中文", "\x00", "tion",
             "-->", " " * 7]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text)), repr(text)
    assert counter.count("ab" * 3000) == len(library.encode("ab" * 3000))


def test_longest_prefix_within_a_budget(tokenizer):
    counter, library = tokenizer
    text = "Prefixes of thisunusuallylongword, counted  twice.\nOver."
    sizes = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
    for budget in range(max(sizes) + 2):
        assert counter.longest_within(text, budget) == max(k for k, n in enumerate(sizes) if n <= budget)


def test_permutation_hits_every_value_once():
    for size in (1, 2, 3, 10, 1000):
        assert sorted(pseudonyms.permute(v, size, KEY, "t") for v in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links():
    # All values are invented.
    text = "a.b7@mail.example.com 4539578763621486 10.0.0.1 +1 (017) 555-7713 2024-02-28 31/12/2023"
    changed, counts = pseudonyms.pseudonymise(text, KEY)
    assert counts == {"email": 1, "card": 1, "address": 1, "date": 2, "phone": 1}
    assert not set(text.split()) & set(changed.split()) - {"+1"}
    card = changed.split()[1]
    assert len(card) == 16 and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise(f"again: {text}", KEY)[0] == f"again: {changed}"
    invalid = "4539578763621487 10.0.0.256 2024-02-30 version 1.2.3 in 2024"
    assert pseudonyms.pseudonymise(invalid, KEY)[0] == invalid


def test_names_in_every_script_and_all_card_groupings_are_replaced():
    # All names are invented; the card number is a made-up one with a valid check digit.
    names = ["иван.петров", "νίκος", "Émile", "राहुल", "王小明", "jose\u0301", "ő", "µ"]
    changed = []
    for name in names:
        text, counts = pseudonyms.pseudonymise(f"to {name}@mail.example now", KEY)
        changed.append(text.removeprefix("to ").removesuffix("@mail.example now"))
        assert counts["email"] == 1 and len(changed[-1]) == len(name)
        assert not any(a == b for a, b in zip(name, changed[-1]) if a != ".") or len(name) > 3 and changed[-1] != name
    assert len({pseudonyms.permute_characters(a + b, KEY, "email") for a in "абвгд" for b in "абвгд"}) == 25
    digits = "37828224631000"
    card = digits + pseudonyms.check_digit(digits)
    for sign in " -":
        text = f"{card[:4]}{sign}{card[4:10]}{sign}{card[10:]}"
        new, counts = pseudonyms.pseudonymise(text, KEY)
        assert counts["card"] == 1 and new != text and [len(p) for p in new.split(sign)] == [4, 6, 5]


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents, tokenizer):
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for documents in (odd_documents, no_documents):
        rows = documents.count()
        assert secret_scan.find_secrets(documents).count() == rows
        assert token_counts.count_tokens(documents, vocabulary).filter("n_tokens >= 0").count() == rows
        changed = documents.select("text", pseudonyms.pseudonyms_of(F.col("text"), KEY).alias("new"))
        assert changed.filter("text <=> new.text").count() == rows


def test_long_runs_of_beginnings_are_scanned_in_proportion_to_their_length():
    import time

    scanner = secret_scan.Scanner(*secret_scan.compile_rules(secret_scan.RULES))
    # Made-up keys: many beginnings of a token without its other parts, and a hexadecimal key among them.
    run, key = b"eyJ" * 170_000, b"0123456789abcdef" * 2
    began = time.process_time()
    assert scanner.spans(run + run) == []
    assert scanner.spans(run + b"-" + key + b"-" + run) == [(len(run) + 1, 2, len(run) + 1 + len(key))]
    assert time.process_time() - began < 20
    token = b"eyJab.eyJcd-ef.0123456789_ABCDEFGH"
    assert scanner.spans(b"x " + token + b" eyJab.eyJcd.e") == [(2, 8, 2 + len(token))]


def test_a_phone_number_has_one_pseudonym_in_all_spellings():
    key = b"key for this test"
    digits = set()
    for text in ("+1 (017) 555-7713", "+1 017 555 7713", "+1-017-555-7713", "+10175557713"):
        changed, counts = pseudonyms.pseudonymise(text, key)
        assert counts["phone"] == 1 and changed.startswith("+1") and changed != text
        assert re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", text)
        digits.add(re.sub(r"\D", "", changed))
    assert len(digits) == 1
